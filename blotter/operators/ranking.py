"""Ranking helpers for per-category result tables.

The tables ranked here are aggregates with one row per distinct category
value (city, crime type, ...): their size follows the number of categories,
not the number of incidents, so a single ordered window over them is cheap.
The aggregation that produces them is a partial + final hash aggregate, so
hot categories never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add 1..n positions following ``order`` (which must be a total order)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    name: str = "rank", salt_col: str | None = None,
                    salts: int = 16) -> DataFrame:
    """Rows ranked 1..k within each ``group`` value, exact.

    A group may hold a large share of all rows, so ranking runs in two
    rounds: first within (group, salt) slices, spread over many tasks, then
    within the group over at most ``salts * k`` survivors.  The union of the
    per-slice top k contains the group's top k, so the result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)) if salt_col else F.lit(0)
    sliced = df.withColumn("_slice", salt)
    w1 = Window.partitionBy(group, "_slice").orderBy(*order)
    first = sliced.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (first.withColumn(name, F.row_number().over(w2).cast("int"))
            .where(F.col(name) <= k).drop("_slice", "_r1"))
