"""Cities compared with their peers: the other cities of their group in the Ward tree of crime mixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators import crosstab, ward
from blotter.operators.lookups import sized_broadcast
from blotter.session import materialize

PEER_GROUPS = 3


def city_peer_benchmark(conformed: DataFrame, directory: DataFrame) -> DataFrame:
    """Crime and arrest rates per city and type, beside those of all its peers taken together.

    ``conformed`` has one row per report.  Every city of a group gets a row for each
    crime type reported in the group.  A rate is null where its divisor is 0.
    """
    reports = conformed.dropna(subset=["city", "crime_type"])
    counted = materialize(reports.groupBy("city_id", "city", "crime_type").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest_made") == "Arrest Made").alias("arrests")),
        "city-type-counts")
    vectors = materialize(ward.entity_vectors(crosstab.city_type_shares(reports), "city", "crime_type", "share"),
                          "city-vectors")
    groups = ward.cut_into(ward.ward_linkage(vectors), vectors, PEER_GROUPS)
    residents = sized_broadcast(directory.select("city_id", F.coalesce("population", F.lit(0)).alias("population")))
    cities = materialize(counted.select("city_id", "city").distinct().join(groups, "city")
                         .join(residents, "city_id", "left").fillna(0, ["population"]), "city-groups")
    # Of a group's totals, what isn't the city's own belongs to its peers.
    people = cities.groupBy("cluster").agg(F.sum("population").alias("group_population"))
    types = counted.join(cities.select("city", "cluster"), "city").groupBy("cluster", "crime_type").agg(
        F.sum("incidents").alias("group_incidents"), F.sum("arrests").alias("group_arrests"))
    own = cities.join(people, "cluster").join(types, "cluster").join(
        counted.drop("city_id"), ["city", "crime_type"], "left").fillna(0, ["incidents", "arrests"])

    def others(name: str) -> Column:
        return F.col(f"group_{name}") - F.col(name)

    return own.select(
        "city", "crime_type", (F.col("group_size") - 1).alias("peers"), "incidents",
        F.try_divide(100000.0 * F.col("incidents"), F.col("population")).alias("per_100k"),
        F.try_divide("arrests", "incidents").alias("arrest_rate"),
        F.try_divide(100000.0 * others("incidents"), others("population")).alias("peer_per_100k"),
        F.try_divide(others("arrests"), others("incidents")).alias("peer_arrest_rate"))
