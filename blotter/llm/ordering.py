"""Numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place within ``group`` from 0 on, and ``group_rows``, its size.

    Rows are sorted over all partitions, so a large group is spread over many
    tasks; only the number of rows that each partition has of a group is added up.
    Nulls come first.  ``rows`` must not have columns called ``_at`` or ``_piece``.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        rows.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_piece", F.shiftright("_at", 33)), "sorted-rows")
    pieces = placed.groupBy(group, "_piece").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    starts = pieces.select(group, "_piece", (before - F.col("_first")).alias("_start"),
                           F.sum("_rows").over(whole).alias("group_rows"))
    return (placed.join(starts, [group, "_piece"]).withColumn("number", F.col("_at") + F.col("_start"))
            .drop("_at", "_piece", "_start"))
