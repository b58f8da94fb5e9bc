"""How incidents change over time, and what goes with their outcome.

Each table starts from one grouped pass over the incidents; comparisons between
years, versions or neighbours in time then run on the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.enrich import with_enriched

SERIES_GAP_DAYS = 14
FACTORS = ["city", "crime_type", "severity", "dow", "time_block"]
VERSIONED_COLUMNS = ["event_time", "city", "location", "latitude", "longitude", "crime_type", "severity",
                     "arrest_made", "number_of_arrests"]


def city_type_mix_drift(enriched: DataFrame) -> DataFrame:
    """Change of each crime type's share in a city from one calendar year to the next.

    A year without a directly preceding one in the city gives no rows.
    """
    counted = (enriched.dropna(subset=["crime_id", "date", "city", "crime_type"])
               .groupBy("city", "year", "crime_type").agg(F.count(F.lit(1)).alias("n")))
    shares = counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("city", "year")))
    # Every share counts for its own year and, as the earlier one, for the next.
    sides = shares.select("city", "crime_type", F.inline(F.array(
        F.struct(F.col("year"), F.col("share"), F.lit(0.0).alias("previous_share")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0.0).alias("share"), F.col("share").alias("previous_share")))))
    both = sides.groupBy("city", "year", "crime_type").agg(
        F.sum("share").alias("share"), F.sum("previous_share").alias("previous_share"))
    city_year = Window.partitionBy("city", "year")
    return (both.withColumn("_now", F.max("share").over(city_year))
            .withColumn("_before", F.max("previous_share").over(city_year))
            .where("_now > 0 AND _before > 0")
            .select("city", "year", "crime_type", "share", "previous_share",
                    (F.col("share") - F.col("previous_share")).alias("change")))


CITY_TYPE_MIX_DRIFT_SQL = with_enriched("""
WITH n AS (SELECT city, year, crime_type, count(*) AS n FROM e WHERE crime_id IS NOT NULL AND date IS NOT NULL
             AND city IS NOT NULL AND crime_type IS NOT NULL GROUP BY ALL),
t AS (SELECT city, year, sum(n) AS t FROM n GROUP BY ALL),
k AS (SELECT DISTINCT a.city, a.year, a.t, b.t AS bt, n.crime_type FROM t a JOIN t b ON b.city = a.city AND b.year = a.year - 1
      JOIN n ON n.city = a.city AND n.year IN (a.year, a.year - 1))
SELECT k.city, k.year, k.crime_type, coalesce(a.n, 0) / k.t AS share, coalesce(b.n, 0) / k.bt AS previous_share,
       coalesce(a.n, 0) / k.t - coalesce(b.n, 0) / k.bt AS change
FROM k LEFT JOIN n a ON a.city = k.city AND a.year = k.year AND a.crime_type = k.crime_type
LEFT JOIN n b ON b.city = k.city AND b.year = k.year - 1 AND b.crime_type = k.crime_type""")


def year_to_date_comparison(enriched: DataFrame) -> DataFrame:
    """Incidents per city and type up to the latest date, and in the same span a year before."""
    latest = enriched.agg(F.max("date").alias("as_of")).withColumn("_before", F.add_months("as_of", -12))
    rows = enriched.dropna(subset=["city", "crime_type", "date"]).crossJoin(F.broadcast(latest))

    def until(day: str, first: Column) -> Column:
        return F.count_if(F.col("date").between(first, F.col(day)))

    counted = rows.groupBy("city", "crime_type", "as_of").agg(
        until("as_of", F.trunc("as_of", "year")).alias("ytd"),
        until("_before", F.trunc("_before", "year")).alias("ytd_before"),
        until("as_of", F.date_sub("as_of", 27)).alias("last_28"),
        until("_before", F.date_sub("_before", 27)).alias("last_28_before"))
    return (counted.where("ytd + ytd_before + last_28 + last_28_before > 0")
            .select("city", "crime_type", "as_of", "ytd", "ytd_before",
                    F.try_divide(100.0 * (F.col("ytd") - F.col("ytd_before")), F.col("ytd_before")).alias("ytd_change_pct"),
                    "last_28", "last_28_before"))


YEAR_TO_DATE_COMPARISON_SQL = with_enriched("""
WITH a AS (SELECT max(date) AS d, CAST(max(date) - INTERVAL 1 YEAR AS DATE) AS b FROM e),
c AS (SELECT city, crime_type, d AS as_of, count(*) FILTER (WHERE date BETWEEN date_trunc('year', d) AND d) AS ytd,
             count(*) FILTER (WHERE date BETWEEN date_trunc('year', b) AND b) AS ytd_before,
             count(*) FILTER (WHERE date BETWEEN d - 27 AND d) AS last_28,
             count(*) FILTER (WHERE date BETWEEN b - 27 AND b) AS last_28_before
      FROM e, a WHERE city IS NOT NULL AND crime_type IS NOT NULL GROUP BY ALL)
SELECT city, crime_type, as_of, ytd, ytd_before, 100.0 * (ytd - ytd_before) / nullif(ytd_before, 0) AS ytd_change_pct,
       last_28, last_28_before
FROM c WHERE ytd + ytd_before + last_28 + last_28_before > 0""")


def repeat_incident_series(enriched: DataFrame) -> DataFrame:
    """Series of one crime type at one address, each incident at most 14 days after the last.

    Only series with two or more report ids are listed.
    """
    place = ["city", "location", "crime_type"]
    reports = (enriched.dropna(subset=["crime_id", "date", *place])
               .groupBy(*place, "date", "crime_id").agg(F.max("arrest_flag").alias("arrested")))
    # Series are told apart by their dates, of which no address has many, however many its reports.
    by_date = Window.partitionBy(*place).orderBy("date")
    starts = F.coalesce(F.date_diff("date", F.lag("date").over(by_date)) > SERIES_GAP_DAYS, F.lit(False))
    dates = (enriched.dropna(subset=["crime_id", "date", *place]).select(*place, "date").distinct()
             .withColumn("_starts", starts.cast("int")).withColumn("_series", F.sum("_starts").over(by_date)))
    per_report = (reports.join(dates, [*place, "date"]).groupBy(*place, "_series", "crime_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.max("arrested").alias("arrested")))
    return (per_report.groupBy(*place, "_series").agg(
        F.min("first").alias("series_start"), F.max("last").alias("series_end"),
        F.count(F.lit(1)).alias("incidents"), F.sum("arrested").alias("arrests"))
        .where("incidents >= 2").drop("_series"))


REPEAT_INCIDENT_SERIES_SQL = with_enriched(f"""
WITH r AS (SELECT city, location, crime_type, date, crime_id, arrest_flag,
                  date - lag(date) OVER (PARTITION BY city, location, crime_type ORDER BY date) AS gap
           FROM e WHERE crime_id IS NOT NULL AND date IS NOT NULL AND city IS NOT NULL AND location IS NOT NULL
             AND crime_type IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE gap > {SERIES_GAP_DAYS}) OVER (PARTITION BY city, location, crime_type ORDER BY date) AS s FROM r)
SELECT city, location, crime_type, min(date) AS series_start, max(date) AS series_end,
       count(DISTINCT crime_id) AS incidents, count(DISTINCT crime_id) FILTER (WHERE arrest_flag = 1) AS arrests
FROM s GROUP BY city, location, crime_type, s HAVING count(DISTINCT crime_id) >= 2""")


def arrest_factor_association(enriched: DataFrame) -> DataFrame:
    """Chi-square and Cramer's V of the arrest outcome with place, type, severity, weekday and time block."""
    levels = (enriched.select("arrest_flag", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])))
        .where(F.col("level").isNotNull()).groupBy("factor", "level")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("arrest_flag").alias("arrests")))
    factor = Window.partitionBy("factor")
    rate = F.sum("arrests").over(factor) / F.sum("n").over(factor)
    # In a table of two outcomes both cells of a level are equally far from what is expected.
    away = F.col("arrests") - F.col("n") * F.col("_rate")
    parts = levels.withColumn("_rate", rate).withColumn(
        "_part", F.try_divide(away * away, F.col("n") * F.col("_rate") * (1 - F.col("_rate"))))
    measured = parts.groupBy("factor").agg(F.sum("n").alias("incidents"), F.count(F.lit(1)).alias("levels"),
                                           F.sum("_part").alias("chi_square"))
    factors = enriched.sparkSession.createDataFrame([(f,) for f in FACTORS], "factor string")
    found = F.when(F.col("levels") >= 2, F.col("chi_square"))
    count = F.coalesce("levels", F.lit(0))
    return factors.join(measured, "factor", "left").select(
        "factor", F.coalesce("incidents", F.lit(0)).alias("incidents"), count.alias("levels"),
        found.alias("chi_square"), (count - 1).alias("degrees"), F.sqrt(found / F.col("incidents")).alias("cramers_v"))


ARREST_FACTOR_ASSOCIATION_SQL = with_enriched(" UNION ALL ".join(f"""
SELECT '{f}' AS factor, CAST(sum(n) AS BIGINT) AS incidents, count(*) AS levels, CASE WHEN count(*) > 1 THEN sum(x) END AS chi_square,
       count(*) - 1 AS degrees, CASE WHEN count(*) > 1 THEN sqrt(sum(x) / sum(n)) END AS cramers_v
FROM (SELECT n, pow(a - n * p, 2) / nullif(n * p, 0) + pow(n - a - n * (1 - p), 2) / nullif(n * (1 - p), 0) AS x
      FROM (SELECT count(*) AS n, sum(arrest_flag) AS a FROM e WHERE {f} IS NOT NULL GROUP BY {f}),
           (SELECT avg(arrest_flag) AS p FROM e WHERE {f} IS NOT NULL))""" for f in FACTORS))


def incident_history(feed: DataFrame) -> DataFrame:
    """All versions of every report on the feed, each with the time span in which it held.

    ``feed`` has each feed_id once.  A message that changes nothing makes no version.
    """
    order = Window.partitionBy("crime_id").orderBy("received_at", "feed_id")
    before = F.lag(F.struct(*VERSIONED_COLUMNS)).over(order)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in VERSIONED_COLUMNS]))
    changes = (feed.where(F.col("crime_id").isNotNull()).withColumn("_before", before)
               .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing))
               .where(F.col("_before").isNull() | (F.size("changed") > 0)))
    return changes.select("crime_id", F.row_number().over(order).alias("version"), F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(order).alias("valid_to"), "changed", "feed_id", *VERSIONED_COLUMNS)


_VERSION = ", ".join(VERSIONED_COLUMNS)
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VERSIONED_COLUMNS)
INCIDENT_HISTORY_SQL = f"""
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM incident_feed WHERE crime_id IS NOT NULL),
v AS (SELECT *, row_number() OVER w AS r, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS c
      FROM f WINDOW w AS (PARTITION BY crime_id ORDER BY received_at, feed_id)),
k AS (SELECT * FROM v WHERE r = 1 OR len(c) > 0)
SELECT crime_id, row_number() OVER w AS version, received_at AT TIME ZONE 'UTC' AS valid_from,
       lead(received_at) OVER w AT TIME ZONE 'UTC' AS valid_to, CASE WHEN r = 1 THEN [] ELSE c END AS changed, feed_id,
       event_time AT TIME ZONE 'UTC' AS event_time, {_VERSION.removeprefix('event_time, ')}
FROM k WINDOW w AS (PARTITION BY crime_id ORDER BY received_at, feed_id)"""
