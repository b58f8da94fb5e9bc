"""Exact Euclidean silhouette over weighted distinct points.

For a point i with label l and weight (copies) w_i:
a_i = sum of distances to the other rows of l / (W_l - 1), copies at distance 0;
b_i = min over labels c != l of (sum of distances to the rows of c) / W_c;
s_i = (b_i - a_i) / max(a_i, b_i), 0 when W_l = 1 or max(a_i, b_i) = 0;
silhouette = sum(w_i s_i) / sum(w_i).

The distance sums need every point against every point.  The points are cut into
blocks, and every block meets all others one after the other in a task of its own, which
adds up its points' distances per label and then finishes their silhouettes.  A task
holds two blocks and the sums of one, whatever the number of points; no pair is
ever a row, and no point passes through the driver.  Several labelings (e.g. one per k
of a sweep) share each distance computation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import kernels
from blotter.operators.enrich import with_enriched
from blotter.operators.features import FEATURES, Z_COLUMNS, _sql_z, weighted_points
from blotter.session import materialize, single_threaded_workers

BLOCK_POINTS = 1_024

_BLOCK_SCHEMA = "block long, weights binary, z binary, codes array<binary>, labels array<array<string>>"


def packed_blocks(points: DataFrame, label_cols: list[str], blocks: int) -> DataFrame:
    """One row per block: its points' weights and places, and for each labeling the labels with their codes."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        coded = [pd.factorize(group[name]) for name in label_cols]
        return pd.DataFrame({
            "block": group["block"].iloc[:1], "weights": group["w"].to_numpy(dtype=float).tobytes(),
            "z": group[Z_COLUMNS].to_numpy(dtype=float).tobytes(),
            "codes": [[codes.astype("<i4").tobytes() for codes, _ in coded]], "labels": [[list(names) for _, names in coded]]})

    labels = [F.col(name).cast("string").alias(name) for name in label_cols]
    return (points.select(F.pmod("pid", F.lit(blocks)).alias("block"), "w", *Z_COLUMNS, *labels)
            .groupBy("block").applyInPandas(pack, _BLOCK_SCHEMA))


class LabelSums:
    """Distance sums of one block's points to every label of one labeling, as blocks arrive."""

    def __init__(self, points: int):
        self.places: dict[str, int] = {}
        self.sums, self.weights = np.zeros((points, 0)), np.zeros(0)

    def columns(self, labels: Iterable[str]) -> list[int]:
        found = [self.places.setdefault(label, len(self.places)) for label in labels]
        new = len(self.places) - len(self.weights)
        self.sums, self.weights = np.pad(self.sums, ((0, 0), (0, new))), np.pad(self.weights, (0, new))
        return found


def block_silhouettes(meetings: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted silhouette sums of each block, whose meetings with all blocks follow each other."""
    current, own, weights = None, [], np.zeros(0)

    def finished() -> Iterator[pd.DataFrame]:
        for labeling, (sums, places) in enumerate(own):
            values = kernels.silhouette_from_sums(sums.sums, places, sums.weights)
            yield pd.DataFrame({"labeling": [labeling], "labels": len(sums.places), "w": weights.sum(),
                                "ws": (weights * values).sum()})

    for batch in meetings:
        for row in batch.itertuples(index=False):
            if row.block != current:
                yield from finished()
                current, weights = row.block, np.frombuffer(row.weights)
                z = np.frombuffer(row.z).reshape(-1, len(Z_COLUMNS))
                own = []
                for codes, labels in zip(row.codes, row.labels):
                    sums = LabelSums(len(weights))
                    own.append((sums, np.array(sums.columns(labels))[np.frombuffer(codes, "<i4")]))
            codes = np.stack([np.frombuffer(column, "<i4") for column in row.other_codes], axis=1)
            onehots = kernels.onehots(codes, np.frombuffer(row.other_weights), [len(labels) for labels in row.other_labels])
            found = kernels.distance_sums(z, np.frombuffer(row.other_z).reshape(-1, len(Z_COLUMNS)), onehots)
            for (sums, _), more, onehot, labels in zip(own, found, onehots, row.other_labels):
                columns = sums.columns(labels)
                sums.sums[:, columns] += more
                sums.weights[columns] += onehot.sum(axis=0)
    yield from finished()


def silhouettes(points: DataFrame, label_cols: list[str], block_points: int = BLOCK_POINTS) -> list[float | None]:
    """Exact weighted silhouette of ``points`` (pid, w, z_*) for each label column; None below two labels."""
    single_threaded_workers(points.sparkSession)
    blocks = max(1, -(-points.count() // block_points))
    packed = materialize(packed_blocks(points, label_cols, blocks), "point-blocks")
    others = packed.toDF("other", *[f"other_{name}" for name in packed.columns[1:]])
    meetings = (packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
                .join(others, "other").repartition(2 * blocks, "block").sortWithinPartitions("block", "other"))
    found = (meetings.mapInPandas(block_silhouettes, "labeling int, labels long, w double, ws double")
             .groupBy("labeling").agg(F.max("labels").alias("labels"), (F.sum("ws") / F.sum("w")).alias("value")).collect())
    values = {row["labeling"]: row["value"] for row in found if row["labels"] >= 2}
    return [values.get(labeling) for labeling in range(len(label_cols))]


def label_silhouette(rows: DataFrame, scale, label: str = "city",
                     block_points: int = BLOCK_POINTS) -> DataFrame:
    """Silhouette of the grouping of feature rows by ``label`` (rows with a null label dropped)."""
    spark = rows.sparkSession
    points = materialize(weighted_points(rows.where(F.col(label).isNotNull()), scale, label=label), "labelled-points")
    counts = points.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("points"), F.count_distinct(label).alias("labels")).first()
    value = silhouettes(points, [label], block_points)[0] if counts["labels"] >= 2 else None
    return spark.createDataFrame([(int(counts["points"]), int(counts["labels"]), value)],
                                 "points bigint, labels bigint, silhouette double")


def _sql_points_silhouette(points_sql: str) -> str:
    """Reference SQL: exact weighted silhouette from a point table p(pid, label, w, z_*)."""
    dist = " + ".join(f"(a.{z} - b.{z}) * (a.{z} - b.{z})" for z in Z_COLUMNS)
    return f"""{points_sql},
tot AS (SELECT label, sum(w) AS wt FROM p GROUP BY label),
s AS (SELECT a.pid, a.label AS own, a.w, b.label, sum(b.w * sqrt({dist})) AS s
      FROM p a CROSS JOIN p b GROUP BY a.pid, a.label, a.w, b.label),
ab AS (SELECT s.pid, s.w, t_own.wt AS w_own,
              max(CASE WHEN s.label = s.own THEN s.s / greatest(t_own.wt - 1, 1) END) AS a,
              min(CASE WHEN s.label <> s.own THEN s.s / t.wt END) AS b
       FROM s JOIN tot t ON t.label = s.label JOIN tot t_own ON t_own.label = s.own
       GROUP BY s.pid, s.w, t_own.wt)
SELECT sum(w * CASE WHEN w_own > 1 AND b IS NOT NULL AND greatest(a, b) > 0
                    THEN (b - a) / greatest(a, b) ELSE 0 END) / sum(w) AS silhouette
FROM ab"""


def _label_silhouette_sql() -> str:
    fr = with_enriched(f"""
, fr AS (SELECT city, {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in FEATURES)} FROM e
         WHERE hour IS NOT NULL AND dow_num IS NOT NULL AND severity_ord IS NOT NULL
           AND latitude IS NOT NULL AND longitude IS NOT NULL),
z AS (SELECT city, {', '.join(f'{_sql_z(f)} AS z_{f}' for f in FEATURES)} FROM fr),
zc AS (SELECT * FROM z WHERE city IS NOT NULL),
p AS (SELECT row_number() OVER () AS pid, city AS label, count(*) AS w, {', '.join(Z_COLUMNS)}
      FROM zc GROUP BY city, {', '.join(Z_COLUMNS)})""".replace("\n, fr AS", "WITH fr AS", 1))
    body = _sql_points_silhouette(fr)
    return body.replace("SELECT sum(w * CASE", "SELECT (SELECT count(*) FROM zc) AS points, "
                        "(SELECT count(DISTINCT label) FROM p) AS labels, sum(w * CASE", 1)


LABEL_SILHOUETTE_SQL = _label_silhouette_sql()
