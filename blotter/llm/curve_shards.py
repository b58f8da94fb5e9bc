"""Sharding along a Hilbert curve through several metadata dimensions.

Every dimension is cut into ranges that hold about equally many documents.  The
resulting cells are visited in the order of a Hilbert curve, whose neighbours
differ in one dimension by one step, and the visit is cut into shards of equal
row counts.  A shard then covers a small box of every dimension, so a filter on
any of them can skip most files.

Everything that touches documents is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, set_aside
from blotter.session import materialize

#: Each dimension has 2**BITS ranges.
BITS = 4

ID_BYTES = 8


def hilbert_positions(dimensions: int, bits: int = BITS) -> list[int]:
    """Position on the curve of every cell, cells numbered with the first dimension on top.

    Walks the cube's halves level by level: ``entry`` is the corner where the
    curve enters the present sub-cube and ``axis`` the direction in which it
    leaves, both of which the Gray code of the octant visited decides.
    """
    positions = []
    mask = (1 << dimensions) - 1

    def turned(value: int, by: int) -> int:
        by %= dimensions
        return (value >> by | value << (dimensions - by)) & mask

    for cell in range(1 << dimensions * bits):
        sides = [cell >> bits * (dimensions - 1 - d) & (1 << bits) - 1 for d in range(dimensions)]
        entry = axis = position = 0
        for level in reversed(range(bits)):
            corner = sum((side >> level & 1) << d for d, side in enumerate(sides))
            gray = turned(corner ^ entry, axis + 1)
            step = gray
            for shift in range(1, dimensions):
                step ^= gray >> shift
            position = position << dimensions | step
            before = 0 if step == 0 else 2 * ((step - 1) // 2)
            entry ^= turned(before ^ before >> 1, -(axis + 1))
            odd = step if step % 2 else step - 1
            ones = 0 if step == 0 else (~odd & odd + 1).bit_length() - 1
            axis = (axis + ones + 1) % dimensions
        positions.append(position)
    return positions


def text_cuts(docs: DataFrame, name: str) -> list[str]:
    """Values that cut a string column into ranges of about equally many rows, as whole strings.

    All rows count.  Distinct values are sorted over all partitions, so there may be any number.
    """
    counts = docs.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n")).where("value IS NOT NULL")
    placed = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    parts = placed.groupBy("part").agg(F.sum("n").alias("rows"))
    total = parts.agg(F.sum("rows")).first()[0]
    if total is None:
        return []
    starts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"))
    end = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    limits = F.array(*[F.lit(total * k >> BITS) for k in range(1, 1 << BITS)])
    held = F.exists(limits, lambda rank: (rank >= F.col("end") - F.col("n")) & (rank < F.col("end")))
    return [row["value"] for row in placed.join(starts, "part").withColumn("end", end).where(held).collect()]


def curve_position(docs: DataFrame, dimensions: list[str]) -> Column:
    """Column expression of a row's place on the curve; null values come before all others."""
    shares, kinds = [k / (1 << BITS) for k in range(1, 1 << BITS)], dict(docs.dtypes)
    numbers = {name: F.col(f"`{name}`").cast("double") for name in dimensions if kinds[name] != "string"}
    quantiles = [F.percentile_approx(value, shares) for value in numbers.values()]
    cuts = dict(zip(numbers, docs.agg(*quantiles).first())) if quantiles else {}
    cell = F.lit(0)
    for name in dimensions:
        value = numbers.get(name, F.col(f"`{name}`"))
        limits = cuts[name] if name in cuts else text_cuts(docs, name)
        above = [F.when(value >= limit, 1).otherwise(0) for limit in set(limits or [])]
        cell = cell * (1 << BITS) + sum(above, F.lit(0))
    return F.element_at(F.lit(hilbert_positions(len(dimensions))), (cell + 1).cast("int"))


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, with its place in the shards.

    Adds ``size`` (UTF-8 bytes of the text, null none, and eight for the id),
    ``text_crc32``, ``curve`` (position on the curve), ``shard`` and ``slot``
    (place in the shard from 0, without gaps); columns of these names are
    replaced.  Shards differ by one row at most.  Rows of one cell are ordered by
    id, so that a cell of any size is cut where needed; rows equal in that too,
    and rows without an id, take neighbouring places in no set order.
    """
    new = ("size", "text_crc32", "curve", "shard", "slot")
    docs, names = set_aside(docs)
    others = [F.col(f"`{name}`") for name in docs.columns if name not in (text_col, *new)]
    text = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    measured = docs.select(*others, (F.length(text) + ID_BYTES).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"),
                           curve_position(docs, dimensions).alias("curve"))
    # Range partitions follow the curve; an id made by Spark holds the partition's
    # number above the row's place in it.  Writing the table makes both final.
    placed = materialize(
        materialize(measured, "curve-positions").repartitionByRange("curve", id_col)
        .sortWithinPartitions("curve", id_col)
        .withColumn("_place", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_place", 33)
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    parts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", before).drop("_rows"))
    rows = placed.count()
    small, larger = divmod(rows, shards)
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    in_larger = F.col("_rank") < larger * (small + 1)
    rest = F.col("_rank") - larger * (small + 1)
    shard = F.when(in_larger, F.floor(F.col("_rank") / (small + 1))).otherwise(
        larger + F.floor(rest / max(small, 1)))
    slot = F.when(in_larger, F.col("_rank") % (small + 1)).otherwise(rest % max(small, 1))
    return (placed.join(parts, part == F.col("_part")).withColumn("_rank", rank)
            .withColumn("shard", shard.cast("int")).withColumn("slot", slot.cast("long"))
            .select(*others, *new).withColumnsRenamed(names))


def write_shards(docs: DataFrame, path: str, dimensions: list[str], id_col: str = "doc_id") -> None:
    """Write whole documents in curve order, so that the files' statistics prune well.

    Files follow the curve in runs of the size that Spark's partitions have.
    """
    (docs.withColumn("_curve", curve_position(docs, dimensions))
     .repartitionByRange("_curve", id_col).sortWithinPartitions("_curve", id_col)
     .drop("_curve").write.parquet(path))


def curve_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards along source, language and length."""
    placed = assign_shards(read_documents(spark, tables_dir), ["source", "lang", "n_chars"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve", "source", "lang",
                         "n_chars")
