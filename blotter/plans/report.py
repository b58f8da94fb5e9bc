"""The incident report: summary sections, segmentation and a catalog of written tables.

Each section writes its summary tables (small: bounded by the number of
cities, types, months and other domains, not by the number of incidents)
and returns a one-row headline built from the tables read back.  Headlines
are formed without joins: every figure comes from a one-row aggregate, the
one-row frames are unioned and a final aggregate takes the single non-null
value of each column.

The whole report enriches the raw rows once, writes the enriched rows
(partitioned by year) and derives every table from that written copy, so
the raw table is parsed a single time however many tables are built.  Each
run writes into a folder of its own; the catalog lists the tables of that
folder only, so tables of earlier runs are never part of a run's output.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import counts, crosstab, features, kpis, segments, sweep, ward
from blotter.operators.enrich import enrich, with_enriched
from blotter.operators.upsert import UPSERT_INCIDENT_FEED_SQL
from blotter.plans.ingest import ingest
from blotter.session import materialize
from blotter.sources.sinks import write_summaries, write_table

OVERVIEW_TABLES = ("crime_type_counts", "city_counts", "severity_counts", "geo_city_summary",
                   "live_feed_kpis")
TIME_PATTERN_TABLES = ("dow_counts", "hour_counts", "time_block_share", "heatmap_dow_hour")
TREND_TABLES = ("monthly_trend", "year_month_matrix", "yearly_totals", "type_share_by_year")
COMPARISON_TABLES = ("arrest_split", "arrest_rate_by_type", "arrest_rate_by_city",
                     "severity_share_by_type", "city_type_profile")

BUILDERS = {
    "crime_type_counts": counts.crime_type_counts,
    "city_counts": counts.city_counts,
    "severity_counts": counts.severity_counts,
    "geo_city_summary": counts.geo_city_summary,
    "live_feed_kpis": kpis.live_feed_kpis,
    "dow_counts": counts.dow_counts,
    "hour_counts": counts.hour_counts,
    "time_block_share": counts.time_block_share,
    "heatmap_dow_hour": crosstab.heatmap_dow_hour,
    "monthly_trend": counts.monthly_trend,
    "year_month_matrix": crosstab.year_month_matrix,
    "yearly_totals": counts.yearly_totals,
    "type_share_by_year": crosstab.type_share_by_year,
    "arrest_split": counts.arrest_split,
    "arrest_rate_by_type": counts.arrest_rate_by_type,
    "arrest_rate_by_city": counts.arrest_rate_by_city,
    "severity_share_by_type": crosstab.severity_share_by_type,
    "city_type_profile": crosstab.city_type_profile,
}

WARD_GROUPS = 3


def new_run_dir(base: str) -> str:
    """A fresh folder below ``base`` for one run's tables."""
    return posixpath.join(base, f"run-{uuid.uuid4().hex}")


def write_section(enriched: DataFrame, names, run_dir: str) -> dict[str, DataFrame]:
    """Build and write the named summary tables; return them read back."""
    return {name: write_table(_single_file(BUILDERS[name](enriched)), posixpath.join(run_dir, name))
            for name in names}


def _single_file(df: DataFrame) -> DataFrame:
    return df.coalesce(1)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row, without a join."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    columns = []
    for frame in frames:
        columns.extend(frame.columns)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def overview_summary(enriched: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    totals = enriched.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.countDistinct("city").alias("cities"),
        F.countDistinct("crime_type").alias("crime_types"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("severity") == "High", 1)).alias("high_count"))
    types = tables["crime_type_counts"]
    top_types = types.agg(
        F.max(F.when(F.col("rank") == 1, F.col("crime_type"))).alias("top_type_1"),
        F.max(F.when(F.col("rank") == 1, F.col("incidents"))).alias("top_type_1_count"),
        F.max(F.when(F.col("rank") == 2, F.col("crime_type"))).alias("top_type_2"),
        F.max(F.when(F.col("rank") == 3, F.col("crime_type"))).alias("top_type_3"))
    top_city = tables["city_counts"].agg(
        F.max(F.when(F.col("rank") == 1, F.col("city"))).alias("top_city"),
        F.max(F.when(F.col("rank") == 1, F.col("incidents"))).alias("top_city_count"))
    row = _one_row(totals, top_types, top_city)
    return row.select(
        F.col("incidents").cast("bigint"), F.col("cities").cast("bigint"),
        F.col("crime_types").cast("bigint"), "first_date", "last_date",
        "top_type_1", F.col("top_type_1_count").cast("bigint"), "top_type_2", "top_type_3",
        F.col("high_count").cast("bigint"),
        F.try_divide(F.col("high_count").cast("double"), F.col("incidents")).alias("high_share"),
        "top_city", F.col("top_city_count").cast("bigint"))


def time_pattern_summary(enriched: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    # Largest count first, then the earlier day / lower hour / earlier block.
    days = tables["dow_counts"].where(F.col("incidents").isNotNull()).agg(
        F.max(F.struct("incidents", (-F.col("dow_num")).alias("o"), "dow")).alias("d"))
    hours = tables["hour_counts"].where(F.col("incidents").isNotNull()).agg(
        F.max(F.struct("incidents", (-F.col("hour")).alias("o"), "hour")).alias("h"))
    share = tables["time_block_share"]
    blocks = share.agg(
        F.max(F.when(F.col("percent").isNotNull(),
                     F.struct("percent", (-F.col("block_ord")).alias("o"), "time_block"))).alias("b"),
        *[F.max(F.when(F.col("time_block") == block, F.col("percent"))).alias(f"{block.lower()}_pct")
          for block in ("Morning", "Afternoon", "Evening", "Night")])
    weekend = enriched.agg(F.try_divide(F.count(F.when(F.col("is_weekend"), 1)).cast("double"),
                                        F.count(F.lit(1))).alias("weekend_share"))
    row = _one_row(days, hours, blocks, weekend)
    return row.select(
        F.col("d")["dow"].alias("busiest_day"), F.col("d")["incidents"].cast("bigint").alias("busiest_day_count"),
        "weekend_share",
        F.col("h")["hour"].cast("int").alias("peak_hour"),
        F.col("h")["incidents"].cast("bigint").alias("peak_hour_count"),
        F.col("b")["time_block"].alias("dominant_block"),
        *[F.col(f"{block}_pct").cast("double") for block in ("morning", "afternoon", "evening", "night")])


def trend_summary(tables: dict[str, DataFrame]) -> DataFrame:
    # The monthly figures are one aggregate row; they are carried to every year as literals.
    stats = tables["monthly_trend"].agg(
        F.avg("incidents").alias("mean"), F.min("incidents").alias("min"),
        F.max("incidents").alias("max")).first()
    return tables["yearly_totals"].where(F.col("year").isNotNull()).select(
        F.col("year").cast("int"), F.col("incidents").cast("bigint"),
        F.lit(stats["mean"]).cast("double").alias("monthly_mean"),
        F.lit(stats["min"]).cast("bigint").alias("monthly_min"),
        F.lit(stats["max"]).cast("bigint").alias("monthly_max"))


def comparison_summary(enriched: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    split = tables["arrest_split"].agg(
        F.coalesce(F.sum(F.when(F.col("arrest_made") == "Arrest Made", F.col("incidents"))),
                   F.lit(0)).alias("arrests"),
        F.coalesce(F.sum(F.when(F.col("arrest_made") == "No Arrest", F.col("incidents"))),
                   F.lit(0)).alias("no_arrests"))
    rate = enriched.agg(F.avg("arrest_flag").alias("arrest_rate"))
    by_type = tables["arrest_rate_by_type"].agg(
        F.min_by("crime_type", "rank").alias("best_type"),
        F.min_by("arrest_rate_pct", "rank").alias("best_type_pct"),
        F.max_by("crime_type", "rank").alias("worst_type"),
        F.max_by("arrest_rate_pct", "rank").alias("worst_type_pct"))
    high = tables["severity_share_by_type"].agg(
        F.min_by("crime_type", "rank").alias("top_high_type"),
        F.min_by("high_pct", "rank").alias("top_high_pct"))
    by_city = tables["arrest_rate_by_city"].agg(
        F.min_by("city", "rank").alias("low_city"),
        F.min_by("arrest_rate_pct", "rank").alias("low_city_pct"),
        F.max_by("city", "rank").alias("high_city"),
        F.max_by("arrest_rate_pct", "rank").alias("high_city_pct"))
    row = _one_row(split, rate, by_type, high, by_city)
    return row.select(
        F.col("arrests").cast("bigint"), F.col("no_arrests").cast("bigint"),
        F.col("arrest_rate").cast("double"),
        "best_type", F.col("best_type_pct").cast("double"),
        "worst_type", F.col("worst_type_pct").cast("double"),
        "top_high_type", F.col("top_high_pct").cast("double"),
        "low_city", F.col("low_city_pct").cast("double"),
        "high_city", F.col("high_city_pct").cast("double"))


def overview_report(enriched: DataFrame, run_dir: str) -> DataFrame:
    return overview_summary(enriched, write_section(enriched, OVERVIEW_TABLES, run_dir))


def time_pattern_report(enriched: DataFrame, run_dir: str) -> DataFrame:
    return time_pattern_summary(enriched, write_section(enriched, TIME_PATTERN_TABLES, run_dir))


def trend_report(enriched: DataFrame, run_dir: str) -> DataFrame:
    return trend_summary(write_section(enriched, TREND_TABLES, run_dir))


def comparison_report(enriched: DataFrame, run_dir: str) -> DataFrame:
    return comparison_summary(enriched, write_section(enriched, COMPARISON_TABLES, run_dir))


# Segmentation tables with a row per incident.
FULL_SIZE_TABLES = frozenset({"incident_cluster_assignments"})


def city_linkage(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cities' crime-type shares as vectors, and the Ward linkage of them."""
    vectors = materialize(
        ward.entity_vectors(crosstab.city_type_shares(enriched), "city", "crime_type", "share"),
        "city-vectors")
    return vectors, materialize(ward.ward_linkage(vectors), "city-linkage")


def segmentation_tables(enriched: DataFrame) -> tuple[dict[str, DataFrame], int]:
    """Sweep, labels, profiles, fingerprints, PCA view and Ward grouping of cities, and the chosen k."""
    rows = materialize(features.feature_rows(enriched), "feature-rows")
    scale, cov = features.fit_scaling_and_covariance(rows)
    result = sweep.run_sweep(rows, scale)
    centroids = sweep.chosen_centroids(result)
    labelled = segments.labelled_incidents(enriched, scale, centroids)
    sums = segments.segment_sums(labelled)
    model = features.pca(cov)
    vectors, linkage = city_linkage(enriched)
    return {
        "kmeans_sweep": sweep.sweep_table(result),
        "incident_cluster_assignments": segments.incident_cluster_assignments(labelled),
        "cluster_profiles": segments.profiles(sums),
        "cluster_fingerprints": segments.fingerprints(sums, scale),
        "pca_variance": features.pca_variance(model, enriched.sparkSession),
        "pca_loadings": features.pca_loadings(model, enriched.sparkSession),
        "pca_centroids": segments.projected_centroids(sums, model),
        "city_ward_linkage": linkage,
        "city_clusters": ward.cut_into(linkage, vectors, WARD_GROUPS),
    }, result.chosen_k


def segmentation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Headline of the segmentation: chosen k and its scores, variance of the 2-D view,
    the largest segment's profile, the plain mean of the segments' arrest rates and
    the number of city groups."""
    chosen = tables["kmeans_sweep"].where(F.col("chosen")).agg(
        F.first("k").alias("chosen_k"), F.first("silhouette").alias("silhouette"),
        F.first("inertia").alias("inertia"))
    view = tables["pca_variance"].agg(F.sum("variance_ratio").alias("pc_variance"))
    profiles = tables["cluster_profiles"]
    largest = profiles.agg(
        F.max(F.struct("size", (-F.col("cluster")).alias("o"), "cluster", "avg_hour", "avg_severity",
                       "arrest_rate", "top_crime", "top_city")).alias("p"),
        F.avg("arrest_rate").alias("arrest_rate"),
        F.sum("size").alias("labelled"))
    groups = tables["city_clusters"].agg(F.countDistinct("cluster").alias("city_groups"))
    row = _one_row(chosen, view, largest, groups)
    p = F.col("p")
    return row.select(
        F.col("chosen_k").cast("int"), "silhouette", "inertia", "pc_variance",
        F.col("labelled").cast("bigint"),
        p["cluster"].cast("int").alias("largest_cluster"), p["size"].cast("bigint").alias("largest_size"),
        p["avg_hour"].alias("largest_avg_hour"), p["avg_severity"].alias("largest_avg_severity"),
        p["arrest_rate"].alias("largest_arrest_rate"), p["top_crime"].alias("largest_top_crime"),
        p["top_city"].alias("largest_top_city"), F.col("arrest_rate").alias("mean_arrest_rate"),
        F.col("city_groups").cast("bigint"))


def segmentation_report(enriched: DataFrame, run_dir: str) -> DataFrame:
    """Write the segmentation tables into ``run_dir``; return the segmentation headline row."""
    tables, _ = segmentation_tables(enriched)
    written = {name: write_table(df if name in FULL_SIZE_TABLES else _single_file(df),
                                 posixpath.join(run_dir, "segmentation", name))
               for name, df in tables.items()}
    return segmentation_summary(written)


def incident_report(raw: DataFrame, run_dir: str) -> DataFrame:
    """The whole report into ``run_dir``; returns the catalog of summary tables written.

    The raw rows are enriched and written once, partitioned by outcome and year; every
    summary reads the written copy.
    """
    spark = raw.sparkSession
    enriched = ingest(raw, posixpath.join(run_dir, "incidents")).enriched

    summaries = {name: BUILDERS[name](enriched) for name in BUILDERS}
    seg_tables, _ = segmentation_tables(enriched)
    write_summaries(spark, {k: v for k, v in seg_tables.items() if k != "city_clusters"},
                    run_dir, "segmentation", FULL_SIZE_TABLES)
    summaries["city_clusters"] = seg_tables["city_clusters"]
    catalog = write_summaries(spark, summaries, run_dir, "tables")
    return write_table(catalog.coalesce(1), posixpath.join(run_dir, "catalog"))


def feed_refresh_report(before: DataFrame, merged: DataFrame, run_dir: str) -> DataFrame:
    """City-month figures that a merge of the feed has changed, old beside new.

    ``before`` holds the enriched incidents, ``merged`` the raw rows after the
    merge.  Writes the merged incidents and every summary table over them into
    ``run_dir``.  A month found on one side only counts 0 on the other.
    """
    stored = write_table(merged, posixpath.join(run_dir, "incidents"))
    after = enrich(stored)
    vectors, linkage = city_linkage(after)
    summaries = {name: build(after) for name, build in BUILDERS.items()}
    write_summaries(after.sparkSession, summaries | {"city_clusters": ward.cut_into(linkage, vectors, WARD_GROUPS)},
                    run_dir, "tables")
    keys = ["city", "year_month"]
    old = counts.city_month_trend(before).toDF(*keys, "incidents_before", "arrests_before")
    new = counts.city_month_trend(after).toDF(*keys, "incidents_after", "arrests_after")
    figures = ["incidents_before", "incidents_after", "arrests_before", "arrests_after"]
    return (old.join(new, keys, "full").fillna(0, figures).select(*keys, *figures)
            .where("incidents_before != incidents_after OR arrests_before != arrests_after"))


FEED_REFRESH_REPORT_SQL = f"""
WITH b AS ({counts.CITY_MONTH_TREND_SQL}),
m AS ({UPSERT_INCIDENT_FEED_SQL}),
a AS ({counts.CITY_MONTH_TREND_SQL.replace("FROM incidents", "FROM m")})
SELECT city, year_month, coalesce(b.incidents, 0) AS incidents_before, coalesce(a.incidents, 0) AS incidents_after,
       coalesce(b.arrests, 0) AS arrests_before, coalesce(a.arrests, 0) AS arrests_after
FROM b FULL JOIN a USING (city, year_month)
WHERE coalesce(b.incidents, 0) <> coalesce(a.incidents, 0) OR coalesce(b.arrests, 0) <> coalesce(a.arrests, 0)"""

# DuckDB statements of the section headlines over the raw ``incidents`` table.
OVERVIEW_REPORT_SQL = with_enriched("""
WITH t AS (SELECT crime_type, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, crime_type) AS r
           FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type),
c AS (SELECT city, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, city) AS r
      FROM e WHERE city IS NOT NULL GROUP BY city),
a AS (SELECT count(*) AS incidents, count(DISTINCT city) AS cities, count(DISTINCT crime_type) AS crime_types,
             min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (WHERE severity = 'High') AS high_count FROM e)
SELECT incidents, cities, crime_types, first_date, last_date,
       (SELECT crime_type FROM t WHERE r = 1) AS top_type_1, (SELECT n FROM t WHERE r = 1) AS top_type_1_count,
       (SELECT crime_type FROM t WHERE r = 2) AS top_type_2, (SELECT crime_type FROM t WHERE r = 3) AS top_type_3,
       high_count, CAST(high_count AS DOUBLE) / nullif(incidents, 0) AS high_share,
       (SELECT city FROM c WHERE r = 1) AS top_city, (SELECT n FROM c WHERE r = 1) AS top_city_count
FROM a""")

TIME_PATTERN_REPORT_SQL = with_enriched("""
WITH d AS (SELECT dow, dow_num, count(*) AS n FROM e WHERE dow_num IS NOT NULL GROUP BY dow, dow_num),
h AS (SELECT hour, count(*) AS n FROM e WHERE hour IS NOT NULL GROUP BY hour),
b AS (SELECT time_block, round_even(100.0 * count(*) / (SELECT count(*) FROM e), 1) AS p,
             CASE time_block WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 ELSE 4 END AS o
      FROM e GROUP BY time_block)
SELECT (SELECT dow FROM d ORDER BY n DESC, dow_num LIMIT 1) AS busiest_day,
       (SELECT n FROM d ORDER BY n DESC, dow_num LIMIT 1) AS busiest_day_count,
       (SELECT CAST(count(*) FILTER (WHERE is_weekend) AS DOUBLE) / nullif(count(*), 0) FROM e) AS weekend_share,
       (SELECT hour FROM h ORDER BY n DESC, hour LIMIT 1) AS peak_hour,
       (SELECT n FROM h ORDER BY n DESC, hour LIMIT 1) AS peak_hour_count,
       (SELECT time_block FROM b ORDER BY p DESC, o LIMIT 1) AS dominant_block,
       (SELECT p FROM b WHERE time_block = 'Morning') AS morning_pct,
       (SELECT p FROM b WHERE time_block = 'Afternoon') AS afternoon_pct,
       (SELECT p FROM b WHERE time_block = 'Evening') AS evening_pct,
       (SELECT p FROM b WHERE time_block = 'Night') AS night_pct""")

TREND_REPORT_SQL = with_enriched("""
WITH m AS (SELECT year_month, count(*) AS n FROM e WHERE year_month IS NOT NULL GROUP BY year_month)
SELECT year, count(*) AS incidents, (SELECT avg(n) FROM m) AS monthly_mean,
       (SELECT min(n) FROM m) AS monthly_min, (SELECT max(n) FROM m) AS monthly_max
FROM e WHERE year IS NOT NULL GROUP BY year""")

COMPARISON_REPORT_SQL = with_enriched("""
WITH t AS (SELECT crime_type, round_even(100.0 * sum(arrest_flag) / count(*), 1) AS p,
                  row_number() OVER (ORDER BY 100.0 * sum(arrest_flag) / count(*) DESC, crime_type) AS r
           FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type),
c AS (SELECT city, round_even(100.0 * sum(arrest_flag) / count(*), 1) AS p,
             row_number() OVER (ORDER BY 100.0 * sum(arrest_flag) / count(*), city) AS r
      FROM e WHERE city IS NOT NULL GROUP BY city),
s0 AS (SELECT crime_type, count(*) FILTER (WHERE severity = 'Low') AS lo,
              count(*) FILTER (WHERE severity = 'Medium') AS me, count(*) FILTER (WHERE severity = 'High') AS hi,
              count(severity) AS rated
       FROM e WHERE crime_id IS NOT NULL AND crime_type IS NOT NULL GROUP BY crime_type),
s AS (SELECT crime_type, CASE WHEN lo + me + hi > 0 THEN 100.0 * hi / (lo + me + hi) END AS h FROM s0 WHERE rated > 0),
sr AS (SELECT crime_type, round_even(h, 1) AS p, row_number() OVER (ORDER BY h DESC NULLS LAST, crime_type) AS r FROM s)
SELECT (SELECT count(*) FROM e WHERE arrest_made = 'Arrest Made') AS arrests,
       (SELECT count(*) FROM e WHERE arrest_made = 'No Arrest') AS no_arrests,
       (SELECT avg(arrest_flag) FROM e) AS arrest_rate,
       (SELECT crime_type FROM t WHERE r = 1) AS best_type, (SELECT p FROM t WHERE r = 1) AS best_type_pct,
       (SELECT crime_type FROM t ORDER BY r DESC LIMIT 1) AS worst_type,
       (SELECT p FROM t ORDER BY r DESC LIMIT 1) AS worst_type_pct,
       (SELECT crime_type FROM sr WHERE r = 1) AS top_high_type, (SELECT p FROM sr WHERE r = 1) AS top_high_pct,
       (SELECT city FROM c WHERE r = 1) AS low_city, (SELECT p FROM c WHERE r = 1) AS low_city_pct,
       (SELECT city FROM c ORDER BY r DESC LIMIT 1) AS high_city,
       (SELECT p FROM c ORDER BY r DESC LIMIT 1) AS high_city_pct""")
