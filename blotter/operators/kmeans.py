"""K-means over weighted distinct points.

Small, fixed centroid sets (a seeded k = 3 run, one Lloyd step) are applied
as literal distance expressions: assignment and update are one aggregate
pass, fully code-generated.  The k = 2..10 sweep with restarts lives in
``sweep``.  Rows sharing a z-vector are one weighted point, so every pass
touches the bounded point set, not the incident rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, Z_COLUMNS, Scaling, _Z_CTE, weighted_points
from blotter.session import checkpoint_dir

MAX_ITERATIONS = 300


def squared_distance(centroid: tuple[float, ...], z_cols: list[str] = Z_COLUMNS) -> Column:
    expr = None
    for c, v in zip(z_cols, centroid):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = term if expr is None else expr + term
    return expr


def nearest(centroids: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centroid, ties to the lowest index."""
    distances = F.array(*[squared_distance(c) for c in centroids])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def severity_start(points: DataFrame) -> list[tuple[float, ...]] | None:
    """Mean z-vector of the rows at severity 1, 2 and 3; None when a level is absent."""
    rows = (points.groupBy("severity_ord")
            .agg(*[(F.sum(F.col(z) * F.col("w")) / F.sum("w")).alias(z) for z in Z_COLUMNS])
            .collect())
    by_level = {int(r["severity_ord"]): tuple(r[z] for z in Z_COLUMNS) for r in rows}
    if any(level not in by_level for level in (1, 2, 3)):
        return None
    return [by_level[1], by_level[2], by_level[3]]


@dataclass
class PassStats:
    size: list[float]
    sums: list[tuple[float, ...]]
    sse: list[float]
    changed: float


def lloyd_pass(points: DataFrame, centroids: list[tuple[float, ...]],
               previous: list[tuple[float, ...]] | None = None) -> PassStats:
    """One assignment + update pass; also counts points whose label differs under ``previous``."""
    k = len(centroids)
    labelled = points.withColumn("_c", nearest(centroids))
    if previous is not None:
        labelled = labelled.withColumn("_chg", (nearest(previous) != F.col("_c")).cast("double") * F.col("w"))
    else:
        labelled = labelled.withColumn("_chg", F.lit(0.0))
    d_own = F.lit(0.0)
    for i, c in enumerate(centroids):
        d_own = F.when(F.col("_c") == i, squared_distance(c)).otherwise(d_own)
    stats = (labelled.withColumn("_d", d_own).groupBy("_c").agg(
        F.sum("w").alias("w"), *[F.sum(F.col(z) * F.col("w")).alias(z) for z in Z_COLUMNS],
        F.sum(F.col("_d") * F.col("w")).alias("sse"), F.sum("_chg").alias("chg")).collect())
    size = [0.0] * k
    sums = [tuple(0.0 for _ in Z_COLUMNS)] * k
    sse = [0.0] * k
    changed = 0.0
    for r in stats:
        i = int(r["_c"])
        size[i] = r["w"]
        sums[i] = tuple(r[z] for z in Z_COLUMNS)
        sse[i] = r["sse"]
        changed += r["chg"]
    return PassStats(size, sums, sse, changed)


def updated(stats: PassStats, centroids: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """Means of the assigned points; an empty cluster keeps its centroid."""
    return [tuple(s / n for s in sums) if n > 0 else c
            for n, sums, c in zip(stats.size, stats.sums, centroids)]


def _points(rows: DataFrame, scale: Scaling, extra: list[str] | None = None) -> DataFrame:
    checkpoint_dir(rows.sparkSession)
    return weighted_points(rows, scale).checkpoint()


def lloyd_step(rows: DataFrame, scale: Scaling) -> DataFrame:
    """One assignment and update from the severity-level start centroids."""
    spark = rows.sparkSession
    points = _points(rows, scale)
    start = severity_start(points.withColumn("severity_ord", F.col("severity_ord").cast("int")))
    schema = "cluster int, size bigint, " + ", ".join(f"c_{f} double" for f in FEATURES) + ", sse double"
    if start is None:
        return spark.createDataFrame([], schema)
    stats = lloyd_pass(points, start)
    new = updated(stats, start)
    out = [(i, int(stats.size[i]), *new[i], float(stats.sse[i])) for i in range(3)]
    return spark.createDataFrame(out, schema)


def kmeans_severity_seeded(rows: DataFrame, scale: Scaling) -> DataFrame:
    """k = 3 Lloyd iterations from the severity-level centroids until the assignment repeats."""
    spark = rows.sparkSession
    points = _points(rows, scale)
    start = severity_start(points.withColumn("severity_ord", F.col("severity_ord").cast("int")))
    schema = ("cluster int, size bigint, iterations int, "
              + ", ".join(f"c_{f} double" for f in FEATURES) + ", inertia double")
    if start is None:
        return spark.createDataFrame([], schema)
    previous, current = None, start
    iterations = 0
    while True:
        stats = lloyd_pass(points, current, previous)
        iterations += 1
        if (previous is not None and stats.changed == 0) or iterations >= MAX_ITERATIONS:
            break
        previous, current = current, updated(stats, current)
    final = updated(stats, current)
    final_stats = lloyd_pass(points, final) if final != current else stats
    out = [(i, int(stats.size[i]), iterations, *final[i], float(final_stats.sse[i])) for i in range(3)]
    return spark.createDataFrame(out, schema)


def _sql_dist(c: str) -> str:
    return " + ".join(f"(z.z_{f} - {c}.z_{f}) * (z.z_{f} - {c}.z_{f})" for f in FEATURES)


LLOYD_STEP_SQL = _Z_CTE.replace(
    "z AS (SELECT crime_id, ", "z AS (SELECT crime_id, severity_ord, ") + f"""
, s AS (SELECT severity_ord, {', '.join(f'avg(z_{f}) AS z_{f}' for f in FEATURES)} FROM z GROUP BY severity_ord),
c0 AS (SELECT * FROM s WHERE severity_ord = 1), c1 AS (SELECT * FROM s WHERE severity_ord = 2),
c2 AS (SELECT * FROM s WHERE severity_ord = 3),
d AS (SELECT z.*, {_sql_dist('c0')} AS d0, {_sql_dist('c1')} AS d1, {_sql_dist('c2')} AS d2
      FROM z, c0, c1, c2),
a AS (SELECT *, CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster FROM d)
SELECT k.cluster, count(a.cluster) AS size,
       {', '.join(f'coalesce(avg(a.z_{f}), any_value(CASE k.cluster WHEN 0 THEN c0.z_{f} WHEN 1 THEN c1.z_{f} ELSE c2.z_{f} END)) AS c_{f}' for f in FEATURES)},
       coalesce(sum(CASE k.cluster WHEN 0 THEN a.d0 WHEN 1 THEN a.d1 ELSE a.d2 END), 0) AS sse
FROM (VALUES (0), (1), (2)) k(cluster) CROSS JOIN c0 CROSS JOIN c1 CROSS JOIN c2
LEFT JOIN a ON a.cluster = k.cluster
GROUP BY k.cluster"""
