"""Incident segments at the chosen k: labels, profiles, fingerprints and PCA view.

Labels come from the chosen run's centroids (at most 10, renumbered by
size descending, then centroid in lexicographic order) applied as literal
distance expressions to each row: no join back from points to rows, and the
projection fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, Z_COLUMNS, Pca, Scaling
from blotter.operators.kmeans import nearest
from blotter.session import materialize

ASSIGNMENT_COLUMNS = ["crime_id", "date", "time_str", "city", "location", "crime_type", "severity",
                      "arrest_made", "number_of_arrests", "hour", "dow", "time_block", "cluster"]


def labelled_incidents(enriched: DataFrame, scale: Scaling, centroids: list[tuple[float, ...]]) -> DataFrame:
    """Enriched rows with all five features present, their z-vector and their cluster."""
    # As in feature_rows: behind explode() the null filter doesn't parse the fields again.
    parsed = F.explode(F.array(F.struct(*[F.col(f).cast("double").alias(f"_f_{f}") for f in FEATURES])))
    feats = (enriched.withColumn("_features", parsed).dropna(subset=[f"_features._f_{f}" for f in FEATURES])
             .select(*enriched.columns, "_features.*"))
    z = [((F.col(f"_f_{f}") - F.lit(scale.mean[i])) / F.lit(scale.std_pop[i])
          if scale.std_pop[i] else F.lit(0.0)).alias(Z_COLUMNS[i]) for i, f in enumerate(FEATURES)]
    with_z = feats.select("*", *z)
    return with_z.withColumn("cluster", (nearest(centroids) if centroids else F.lit(None)).cast("int"))


def incident_cluster_assignments(labelled: DataFrame) -> DataFrame:
    return labelled.select(*ASSIGNMENT_COLUMNS)


def segment_sums(labelled: DataFrame) -> DataFrame:
    """Rows, sums and counts per (cluster, crime type, city), stored: all that describes the segments.

    Their number follows the types and cities, so the incidents are labelled and read once
    for profiles, fingerprints and centroids together.
    """
    summed = {"severity": "severity_ord", "flags": "arrest_flag", "arrests": "number_of_arrests",
              **{f: f"_f_{f}" for f in FEATURES}, **{z: z for z in Z_COLUMNS}}
    return materialize(labelled.groupBy("cluster", "crime_type", "city").agg(
        F.count(F.lit(1)).alias("n"), F.count("number_of_arrests").alias("with_arrests"),
        F.count_if("is_weekend").alias("weekend"), *[F.sum(column).alias(name) for name, column in summed.items()]),
        "segment-sums")


def _mean(name: str, rows: str = "n") -> Column:
    return F.try_divide(F.sum(name), F.sum(rows))


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, mean hour and severity, arrest rate, mean arrests, top crime and city, weekend share."""
    return profiles(segment_sums(labelled))


def profiles(sums: DataFrame) -> DataFrame:
    """Cluster profiles from ``segment_sums``.

    Top crime and city are modes (ties to the code-point smallest value).
    """
    base = sums.groupBy("cluster").agg(
        F.sum("n").alias("size"),
        _mean("hour").alias("avg_hour"),
        _mean("severity").alias("avg_severity"),
        _mean("flags").alias("arrest_rate"),
        _mean("arrests", "with_arrests").alias("avg_arrests"),
        _mean("weekend").alias("weekend_share"))

    def mode(col: str, name: str) -> DataFrame:
        counts = sums.where(F.col(col).isNotNull()).groupBy("cluster", col).agg(F.sum("n").alias("n"))
        return counts.groupBy("cluster").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v")))["v"].alias(name))

    return (base.join(mode("crime_type", "top_crime"), "cluster", "left")
            .join(mode("city", "top_city"), "cluster", "left")
            .select("cluster", "size", "avg_hour", "avg_severity", "arrest_rate", "avg_arrests",
                    "top_crime", "top_city", "weekend_share"))


def cluster_fingerprints(labelled: DataFrame, scale: Scaling) -> DataFrame:
    """Per cluster and feature: (cluster mean - overall mean) / overall sample std (raw features)."""
    return fingerprints(segment_sums(labelled), scale)


def fingerprints(sums: DataFrame, scale: Scaling) -> DataFrame:
    """Cluster fingerprints from ``segment_sums``."""
    means = sums.groupBy("cluster").agg(*[_mean(f).alias(f) for f in FEATURES])
    cells = []
    for i, f in enumerate(FEATURES):
        sd = scale.std_samp[i]
        value = (F.col(f) - F.lit(scale.mean[i])) / F.lit(sd) if sd else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(f).alias("feature"), value.alias("fingerprint")))
    return means.select("cluster", F.inline(F.array(*cells)))


def pca_centroids(labelled: DataFrame, model: Pca) -> DataFrame:
    """Cluster centroids (mean z of members) projected on the first two components."""
    return projected_centroids(segment_sums(labelled), model)


def projected_centroids(sums: DataFrame, model: Pca) -> DataFrame:
    """Projected cluster centroids from ``segment_sums``."""
    cent = sums.groupBy("cluster").agg(*[_mean(z).alias(z) for z in Z_COLUMNS])
    return cent.select("cluster", model.score(0).alias("pc1"), model.score(1).alias("pc2"))
