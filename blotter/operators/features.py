"""Clustering features: rows, scaling, covariance and principal components.

The five features are hour, dow_num, severity_ord, latitude and longitude.
Moments and the covariance matrix come from one global aggregate each
(partial per task).  The scaling is 10 numbers and the covariance 25, so
they are brought to the driver and applied as literals: standardising a
row is then a projection that fuses into the scan, with no join.  The
5 x 5 eigen-decomposition for PCA runs on the driver, as in Spark ML.

Weighted distinct points: the features take few values (24 hours, 7 days,
3 levels, one coordinate pair per city), so feature rows collapse to a
bounded set of distinct z-vectors with a weight (row count).  Sums over
rows equal weighted sums over points, which is what keeps K-means and the
exact silhouette cheap at any row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.enrich import with_enriched

FEATURES = ["hour", "dow_num", "severity_ord", "latitude", "longitude"]
Z_COLUMNS = [f"z_{f}" for f in FEATURES]


def feature_rows(enriched: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows with all five features present (copies kept), features as doubles.

    ``extra`` names further enriched columns to carry along (labels, fields
    to profile), so later steps need no join back to the incidents.
    """
    # Behind explode() the null filter can't move below the projection, where it
    # would parse date and time once more for every feature.
    parsed = F.explode(F.array(F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES])))
    found = enriched.withColumn("_features", parsed).dropna(subset=[f"_features.{f}" for f in FEATURES])
    return found.select("crime_id", *[f"_features.{f}" for f in FEATURES],
                        "arrest_flag", "number_of_arrests", *(extra or []))


_FEATURE_ROWS_CTE = with_enriched("""
, fr AS (SELECT crime_id, CAST(hour AS DOUBLE) AS hour, CAST(dow_num AS DOUBLE) AS dow_num,
               CAST(severity_ord AS DOUBLE) AS severity_ord, latitude, longitude, arrest_flag, number_of_arrests
        FROM e WHERE hour IS NOT NULL AND dow_num IS NOT NULL AND severity_ord IS NOT NULL
          AND latitude IS NOT NULL AND longitude IS NOT NULL)
""".replace("\n, fr AS", "WITH fr AS", 1))

FEATURE_ROWS_SQL = _FEATURE_ROWS_CTE + "SELECT * FROM fr"


@dataclass(frozen=True)
class Scaling:
    """Per-feature row count, mean, population and sample standard deviation."""
    rows: int
    mean: tuple[float, ...]
    std_pop: tuple[float | None, ...]
    std_samp: tuple[float | None, ...]

    def z(self, feature: str) -> Column:
        """(f - mean) / std_pop, 0 when std_pop is 0."""
        i = FEATURES.index(feature)
        sd = self.std_pop[i]
        if not sd:
            return F.lit(0.0)
        return (F.col(feature) - F.lit(self.mean[i])) / F.lit(sd)

    def z_columns(self) -> list[Column]:
        return [self.z(f).alias(z) for f, z in zip(FEATURES, Z_COLUMNS)]


def _moment_aggs() -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"p_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    return aggs


def moments_table(rows: DataFrame) -> DataFrame:
    """Five rows: feature, rows, mean, std_pop, std_samp (one aggregate pass)."""
    one = rows.agg(*_moment_aggs())
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("rows"), F.col(f"m_{f}").alias("mean"),
                 F.col(f"p_{f}").alias("std_pop"), F.col(f"s_{f}").alias("std_samp"))
        for f in FEATURES])))


STANDARDIZED_MOMENTS_SQL = _FEATURE_ROWS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*) AS rows, avg({f}) AS mean, stddev_pop({f}) AS std_pop, "
    f"CASE WHEN count(*) >= 2 THEN stddev_samp({f}) END AS std_samp FROM fr" for f in FEATURES)


def scaling(rows: DataFrame) -> Scaling:
    """The moments of the feature rows, as driver-side numbers (10 values)."""
    return _scaling_from(rows.agg(*_moment_aggs()).first())


def _scaling_from(r) -> Scaling:
    return Scaling(rows=int(r["rows"]),
                   mean=tuple(r[f"m_{f}"] for f in FEATURES),
                   std_pop=tuple(r[f"p_{f}"] for f in FEATURES),
                   std_samp=tuple(r[f"s_{f}"] for f in FEATURES))


def standardized_features(rows: DataFrame, scale: Scaling) -> DataFrame:
    return rows.select("crime_id", *scale.z_columns())


def _sql_z(f: str) -> str:
    return (f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 "
            f"ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END")


_Z_CTE = _FEATURE_ROWS_CTE + f""", z AS (SELECT crime_id, {', '.join(f'{_sql_z(f)} AS z_{f}' for f in FEATURES)} FROM fr)
"""

STANDARDIZED_FEATURES_SQL = _Z_CTE + "SELECT * FROM z"


def covariance_matrix(rows: DataFrame) -> np.ndarray:
    """Covariance of the standardised features: covar_pop(a, b) / (sd_a sd_b), 0 for a constant feature.

    One aggregate pass over the raw features gives the whole matrix; it
    equals the mean of z_a * z_b over the rows.
    """
    return _covariance_from(rows.agg(*_covariance_aggs()).first())


def _covariance_aggs() -> list[Column]:
    aggs = [F.stddev_pop(f).alias(f"sd_{i}") for i, f in enumerate(FEATURES)]
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"c_{i}_{j}"))
    return aggs


def _covariance_from(r) -> np.ndarray:
    n = len(FEATURES)
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            si, sj = r[f"sd_{i}"], r[f"sd_{j}"]
            c = r[f"c_{i}_{j}"]
            v = 0.0 if (not si or not sj or c is None) else c / (si * sj)
            cov[i, j] = cov[j, i] = v
    return cov


def fit_scaling_and_covariance(rows: DataFrame) -> tuple[Scaling, np.ndarray]:
    """Moments and standardised covariance from a single aggregate pass over the rows."""
    r = rows.agg(*_moment_aggs(), *_covariance_aggs()).first()
    return _scaling_from(r), _covariance_from(r)


def feature_covariance(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    cov = covariance_matrix(rows)
    data = [(a, b, float(cov[i, j])) for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES)]
    return spark.createDataFrame(data, "feature_a string, feature_b string, covariance double")


FEATURE_COVARIANCE_SQL = _Z_CTE + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, avg(z_{a} * z_{b}) AS covariance FROM z"
    for a in FEATURES for b in FEATURES)


@dataclass(frozen=True)
class Pca:
    """Leading two principal directions of the standardised features."""
    eigenvalues: tuple[float, ...]
    vectors: tuple[tuple[float, ...], ...]
    trace: float

    def score(self, component: int, z_cols: list[str] = Z_COLUMNS) -> Column:
        v = self.vectors[component]
        expr = None
        for coef, c in zip(v, z_cols):
            term = F.col(c) * F.lit(float(coef))
            expr = term if expr is None else expr + term
        return expr


def pca(cov: np.ndarray, components: int = 2) -> Pca:
    """Eigen-decomposition of the covariance; each vector signed so its largest |entry| is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    chosen = []
    for idx in order[:components]:
        v = vecs[:, idx].copy()
        pivot = int(np.argmax(np.abs(v)))
        if v[pivot] < 0:
            v = -v
        chosen.append(tuple(float(x) for x in v))
    return Pca(eigenvalues=tuple(float(vals[i]) for i in order[:components]),
               vectors=tuple(chosen), trace=float(np.trace(cov)))


def pca_variance(model: Pca, spark) -> DataFrame:
    rows = [(i + 1, ev, (ev / model.trace) if model.trace else None)
            for i, ev in enumerate(model.eigenvalues)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, variance_ratio double")


def pca_loadings(model: Pca, spark) -> DataFrame:
    rows = [(c + 1, f, model.vectors[c][i]) for c in range(len(model.vectors)) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_scores(rows: DataFrame, scale: Scaling, model: Pca) -> DataFrame:
    z = rows.select("crime_id", *scale.z_columns())
    return z.select("crime_id", model.score(0).alias("pc1"), model.score(1).alias("pc2"))


def weighted_points(rows: DataFrame, scale: Scaling, label: str | None = None) -> DataFrame:
    """Distinct feature vectors (and label) with their row count as weight ``w``.

    ``pid`` is a stable 64-bit id of the vector, used to seed random choices
    independently of partitioning.
    """
    keys = FEATURES + ([label] if label else [])
    pts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("w"))
    return pts.select(F.xxhash64(*FEATURES).alias("pid"), *keys, "w", *scale.z_columns())

