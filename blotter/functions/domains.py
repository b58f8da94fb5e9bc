"""Small ordered domains as DataFrames built inside the JVM (no driver data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import MONTHS, TIME_BLOCKS, WEEKDAYS

# Severity levels and their order.
SEVERITY_LEVELS = ["Low", "Medium", "High"]


def literal_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table as an inline array of structs."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def weekday_domain(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, [(d, i) for i, d in enumerate(WEEKDAYS)], ["dow", "dow_num"])


def severity_domain(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, [(s, i + 1) for i, s in enumerate(SEVERITY_LEVELS)],
                        ["severity", "severity_ord"])


def block_domain(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, [(b, i + 1) for i, b in enumerate(TIME_BLOCKS)],
                        ["time_block", "block_ord"])


def hour_domain(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))
