"""Completion of sparse (row, column) counts to a full grid.

Summary tables such as type share by year list every (row, column) pair,
0 where no incident falls.  The counts are written once, so the keys are read
from them and not from the incidents again, and a bucketed equi-join spreads
the pairs over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

PRODUCT_BUCKETS = 64


def complete_grid(counts: DataFrame, row_key: str, col_key: str, value_col: str) -> DataFrame:
    """All (row_key, col_key) pairs of keys present in ``counts``; missing values 0."""
    counts = materialize(counts, "grid-counts")
    buckets = F.sequence(F.lit(0), F.lit(PRODUCT_BUCKETS - 1))
    rows = counts.select(row_key).distinct().withColumn("_b", F.explode(buckets))
    cols = counts.select(col_key).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col_key), F.lit(PRODUCT_BUCKETS)).cast("int"))
    return (rows.join(cols, "_b").drop("_b").join(counts, [row_key, col_key], "left")
            .withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0).cast("long"))))
