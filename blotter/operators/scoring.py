"""A stored segment model, and new reports placed in its segments without another fit."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, Z_COLUMNS, Scaling, moments_table
from blotter.operators.kmeans import nearest
from blotter.operators.upsert import feed_versions, newest_per_crime_id
from blotter.sources.sinks import write_table


def store_model(rows: DataFrame, labelled: DataFrame, path: str) -> None:
    """Write the scaling of the feature ``rows`` and the mean z-vector of every segment of ``labelled``."""
    write_table(moments_table(rows).coalesce(1), posixpath.join(path, "scaling"))
    centroids = labelled.where("cluster IS NOT NULL").groupBy("cluster").agg(
        F.array(*[F.avg(z) for z in Z_COLUMNS]).alias("centroid"))
    write_table(centroids.coalesce(1), posixpath.join(path, "centroids"))


def load_model(spark: SparkSession, path: str) -> tuple[Scaling, dict[int, list[float]]]:
    """The stored scaling and the centroid of every segment: a few dozen numbers."""
    moments = {row.feature: row for row in spark.read.parquet(posixpath.join(path, "scaling")).collect()}
    centroids = spark.read.parquet(posixpath.join(path, "centroids")).orderBy("cluster").collect()
    mean, std_pop, std_samp = (tuple(moments[f][name] for f in FEATURES) for name in ("mean", "std_pop", "std_samp"))
    return (Scaling(moments[FEATURES[0]].rows, mean, std_pop, std_samp),
            {row.cluster: list(row.centroid) for row in centroids})


def feed_features(feed: DataFrame) -> DataFrame:
    """The newest version of every report on the feed with its clustering features."""
    severity = F.col("severity")
    return newest_per_crime_id(feed_versions(feed)).select(
        "crime_id", F.hour("event_time").alias("hour"), F.weekday("event_time").alias("dow_num"),
        F.when(severity == "Low", 1).when(severity == "Medium", 2).when(severity == "High", 3).alias("severity_ord"),
        "latitude", "longitude")


def place_in_segments(reports: DataFrame, scale: Scaling, centroids: dict[int, list[float]]) -> DataFrame:
    """(crime_id, cluster, distance, centroid) per report: its nearest segment, ties to the lower number.

    All three are null where a feature is missing or the model has no segments.
    """
    if not centroids:
        return reports.select("crime_id", F.lit(None).cast("int").alias("cluster"),
                              F.lit(None).cast("double").alias("distance"),
                              F.lit(None).cast("array<double>").alias("centroid"))
    complete = F.lit(True)
    for feature in FEATURES:
        complete = complete & F.col(feature).isNotNull()
    place = F.when(complete, nearest([tuple(c) for c in centroids.values()]))
    placed = reports.select("crime_id", *FEATURES, *scale.z_columns()).withColumn("_place", place)
    chosen = placed.withColumn("centroid", F.get(F.array(*[
        F.array(*map(F.lit, centroid)) for centroid in centroids.values()]), F.col("_place")))
    apart = F.zip_with(F.array(*Z_COLUMNS), F.col("centroid"), lambda x, y: (x - y) * (x - y))
    return chosen.select(
        "crime_id", F.get(F.array(*map(F.lit, centroids)), F.col("_place")).cast("int").alias("cluster"),
        F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, part: total + part)).alias("distance"), "centroid")
