"""Exact search for the vectors with the largest inner product, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it.  Sorted by this
key, the vectors around a pivot are cut into rings.  By the triangle inequality a
ring's distances bound how near its vectors can be to a query, and with their
length how large an inner product can be.  A block of queries first visits the rings
nearest to it.  After that it opens only those rings whose bound still reaches the
last place of some query's list, so nothing is missed.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.ordering import numbered
from blotter.session import materialize, single_threaded_workers

#: Vectors of a ring, queries of a block, and rings that a block visits in one task.
RING = 4096
BLOCK = 1024
RINGS_AT_ONCE = 16

#: Pivots are fitted on about this many vectors; every vector is indexed.
SAMPLE = 16_384
MAX_PIVOTS = 256

#: Vectors of this squared length or more take no part, so that every score is exact.
MAX_SQUARE = 2.0 ** 52


def fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` groups of near vectors, or fewer if there are not as many vectors."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:count]]
    for _ in range(10):
        nearest = distances(sample, pivots).argmin(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(used), sample.shape[1]))
        np.add.at(sums, nearest, sample)
        pivots = sums / np.bincount(nearest)[:, None]
    return pivots


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector from every pivot."""
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def slack(square: float | np.ndarray) -> float | np.ndarray:
    """What rounding may take from a bound on scores of vectors of this squared length."""
    return 1e-7 * square + 1e-3


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every row, ties going to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else rows
    return order[np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows)))) < k]


class Expansion:
    """One block of queries and its visits to rings; ``kind`` is the type of a stored component."""

    def __init__(self, pivots: np.ndarray, kind: str, k: int):
        self.pivots, self.kind, self.k = pivots, kind, k

    def vectors(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, self.kind).reshape(-1, self.pivots.shape[1]).astype(np.float64)

    def floors(self, block: pd.Series, ids: np.ndarray) -> np.ndarray:
        """Score that a match of each query has to reach, as far as earlier visits tell."""
        least = np.full(len(ids), -np.inf)
        if block["full_ids"] is not None:
            order = np.argsort(ids)
            least[order[np.searchsorted(ids, block["full_ids"], sorter=order)]] = block["full_scores"]
        return least

    def __call__(self, blocks: pd.DataFrame, rings: pd.DataFrame) -> pd.DataFrame:
        block = blocks.iloc[0]
        queries, own_ids = self.vectors(block["vectors"]), np.frombuffer(block["ids"], "<i8")
        least = self.floors(block, own_ids)
        apart = distances(queries, self.pivots)[:, rings["pivot"].to_numpy()]
        gaps = np.maximum(0, np.maximum(apart - rings["high"].to_numpy(), rings["low"].to_numpy() - apart))
        both = (queries ** 2).sum(axis=1)[:, None] + rings["longest"].to_numpy()
        most = (both - gaps ** 2) / 2 + slack(both)
        # float32 holds whole numbers up to 2**24, and no partial sum exceeds the product of two lengths.
        queries = queries.astype(np.float32 if both.max() / 2 < 2 ** 24 else np.float64)
        rows, ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        for i in np.argsort(gaps.mean(axis=0), kind="stable"):
            open_rows = np.flatnonzero(most[:, i] >= least)
            if not len(open_rows):
                continue
            ring_ids = np.frombuffer(rings["ids"].iloc[i], "<i8")
            found = queries[open_rows] @ self.vectors(rings["vectors"].iloc[i]).astype(queries.dtype).T
            found[own_ids[open_rows][:, None] == ring_ids] = -np.inf
            limit = least[open_rows]
            if len(ring_ids) > self.k:
                limit = np.maximum(limit, np.partition(found, -self.k, axis=1)[:, -self.k])
            new_rows, places = np.nonzero((found >= limit[:, None]) & (found > -np.inf))
            rows = np.append(rows, open_rows[new_rows])
            ids, scores = np.append(ids, ring_ids[places]), np.append(scores, found[new_rows, places])
            kept = best(rows, ids, scores, self.k)
            rows, ids, scores = rows[kept], ids[kept], scores[kept]
            full = np.flatnonzero(np.bincount(rows, minlength=len(queries)) == self.k)
            last = np.searchsorted(rows, full, side="right") - 1
            least[full] = np.maximum(least[full], scores[last])
        return pd.DataFrame({"block": block["block"], "query_id": own_ids[rows], "vec_id": ids,
                             "score": scores.astype(np.int64)})


def packed_rows(rows: DataFrame, keys: list[str], pivots: np.ndarray, kind: str) -> DataFrame:
    """One row for each value of ``keys`` with its ids and vectors and their squared length at most.

    ``low`` and ``high`` are the range of their distances from their own pivots, ``near`` and ``far``
    those from every pivot.
    """
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        data = b"".join(group["vector"])
        vectors = np.frombuffer(data, kind).reshape(len(group), -1).astype(np.float64)
        apart = distances(vectors, pivots)
        return group[keys].iloc[:1].assign(
            low=group["distance"].min(), high=group["distance"].max(), longest=(vectors ** 2).sum(axis=1).max(),
            near=[apart.min(axis=0)], far=[apart.max(axis=0)],
            ids=group["vec_id"].to_numpy("<i8").tobytes(), vectors=data)

    schema = ", ".join(f"{key} long" for key in keys)
    return rows.select(*keys, "distance", "vec_id", "vector").groupBy(*keys).applyInPandas(pack, (
        f"{schema}, low double, high double, longest double, near array<double>, far array<double>, "
        "ids binary, vectors binary"))


def whole_vectors(vectors: DataFrame, is_query: Column, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """Rows that take part, with their components as whole numbers."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_SQUARE))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x))).where(square < MAX_SQUARE))


def ring_visits(blocks: DataFrame, rings: DataFrame) -> DataFrame:
    """Every block of queries with every ring, the nearest first, in steps of ``RINGS_AT_ONCE``.

    ``most`` is the highest score that the distances allow between the two.
    """
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("high"), F.col("low") - F.col("far"))
    both = F.col("longest") + F.col("longest_query")
    order = Window.partitionBy("block").orderBy("gap", "near", "pivot", "ring")
    return (blocks.select("block", F.col("longest").alias("longest_query"),
                          F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "range"))
            .select("block", "longest_query", "pivot", "range.near", "range.far")
            .join(rings.select("pivot", "ring", "low", "high", "longest"), "pivot")
            .select("block", "pivot", "ring", "near", gap.alias("gap"),
                    ((both - gap ** 2) / 2 + slack(both)).alias("most"))
            .withColumn("step", F.floor((F.row_number().over(order) - 1) / RINGS_AT_ONCE)))


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: float, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, ties going to the smaller id.

    Components are first multiplied by ``scale`` and rounded down, so scores are whole
    numbers.  All rows are candidates, also repeated ones, but for those with the
    query's own id; an id asks once.  Rows with a null id, a null vector, or a component
    that is null, infinite or not a number take no part, nor do vectors so long that
    scores could be inexact (see ``MAX_SQUARE``).  A shorter vector counts as filled up with zeros.

    Returns ``query_id``, ``rank`` from 1 on, ``vec_id`` and ``score``: fewer than ``k`` rows for a query if
    there are not as many candidates, and none for an empty table.
    """
    spark = vectors.sparkSession
    single_threaded_workers(spark)
    whole = materialize(whole_vectors(vectors, is_query, scale, id_col, vector_col), "whole-vectors")
    count, width, largest = whole.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(
        F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    width = max(width or 0, 1)
    kind = next(f"<i{size}" for size in (1, 2, 4, 8) if (largest or 0) < 1 << 8 * size - 1)

    def matrix(column: pd.Series) -> np.ndarray:
        filled = np.zeros((len(column), width), dtype=kind)
        for row, vector in zip(filled, column):
            row[:len(vector)] = vector
        return filled

    sample = whole.select("vector").sample(min(1.0, SAMPLE / max(count, 1)), seed=0).toPandas()["vector"]
    pivots = np.zeros((1, width))
    if len(sample):
        pivots = fit_pivots(matrix(sample).astype(np.float64), min(MAX_PIVOTS, 1 + count // RING))

    @F.pandas_udf("pivot long, distance double, vector binary")
    def keyed(column: pd.Series) -> pd.DataFrame:
        found = matrix(column)
        apart = distances(found.astype(np.float64), pivots)
        return pd.DataFrame({"pivot": apart.argmin(axis=1), "distance": apart.min(axis=1),
                             "vector": [row.tobytes() for row in found]})

    placed = materialize(whole.select("vec_id", "is_query", keyed("vector").alias("key"))
                         .select("vec_id", "is_query", "key.*"), "pivot-keys")
    rings = numbered(placed, "pivot", "distance", "vec_id").withColumn("ring", F.floor(F.col("number") / RING))
    rings = materialize(packed_rows(rings, ["pivot", "ring"], pivots, kind), "pivot-rings")
    key = F.min(F.struct("pivot", "distance", "vector")).alias("key")
    asking = placed.where("is_query").groupBy("vec_id").agg(key).select(F.lit(0).alias("all"), "vec_id", "key.*")
    blocks = numbered(asking, "all", "pivot", "distance", "vec_id")
    blocks = blocks.withColumn("block", F.floor(F.col("number") / BLOCK))
    blocks = materialize(packed_rows(blocks, ["block"], pivots, kind), "query-blocks")
    visits = materialize(ring_visits(blocks, rings), "ring-visits")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    expand = Expansion(pivots, kind, k)

    def matches(opened: DataFrame, known: DataFrame, name: str) -> DataFrame:
        asked = (blocks.select("block", "ids", "vectors").join(known, "block", "left")
                 .join(opened.select("block", "step").distinct(), "block"))
        # New names keep the two sides' columns apart, which come from the same table.
        visited = (opened.select("block", "step", "pivot", "ring").toDF("block", "step", "pivot", "ring")
                   .join(rings.drop("near", "far"), ["pivot", "ring"]))
        left, right = (side.repartition(partitions, "block", "step").groupBy("block", "step")
                       for side in (asked, visited))
        return materialize(left.cogroup(right).applyInPandas(
            lambda one, two: expand(one, two), "block long, query_id long, vec_id long, score long"), name)

    full = F.sort_array(F.collect_list(F.struct("query_id", "least")))
    nothing = spark.createDataFrame([], "block long, full_ids array<long>, full_scores array<long>")
    first = matches(visits.where("step = 0"), nothing, "nearest-matches")
    known = materialize(
        first.groupBy("block", "query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
        .where(F.col("found") == k).groupBy("block").agg(full.alias("full"), F.min("least").alias("least"))
        .select("block", "full.query_id", "full.least", F.col("least").alias("lowest"))
        .toDF("block", "full_ids", "full_scores", "lowest"), "query-limits")
    reach = (visits.where("step > 0").join(known.join(blocks.select("block", "ids"), "block")
             .where(F.size("full_ids") == F.octet_length("ids") / 8).select("block", "lowest"), "block", "left")
             .where("lowest IS NULL OR most >= lowest"))
    others = matches(reach, known.drop("lowest"), "farther-matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def sampled_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 20 best matches of every twentieth embedding: what approximate indexes are measured against."""
    vectors = spark.read.parquet(posixpath.join(tables_dir, "embeddings.parquet"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0)
