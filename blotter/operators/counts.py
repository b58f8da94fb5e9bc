"""Count, rate and share tables over enriched incidents.

Conventions: text is compared exactly (case and spaces distinguish values);
repeated rows count each time; null keys form no group; rounding is half to
even (``bround``); ties in rankings go to the code-point smaller name.  Each
table is one partial + final hash aggregate over the scan, with column
pruning down to the fields it reads; fixed domains (weekdays, hours, blocks,
severity levels) are completed by joining a broadcast literal domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import domains
from blotter.functions.calendar import TIME_BLOCKS
from blotter.operators.enrich import with_enriched
from blotter.operators.ranking import rank_rows, top_k_per_group


def _count_by(enriched: DataFrame, key: str) -> DataFrame:
    return (enriched.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("incidents")))


def crime_type_counts(enriched: DataFrame) -> DataFrame:
    counts = _count_by(enriched, "crime_type")
    return rank_rows(counts, [F.desc("incidents"), F.asc("crime_type")]) \
        .select("crime_type", "incidents", "rank")


CRIME_TYPE_COUNTS_SQL = with_enriched("""
SELECT crime_type, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, crime_type) AS INTEGER) AS rank
FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type""")


def city_counts(enriched: DataFrame) -> DataFrame:
    counts = _count_by(enriched, "city")
    return rank_rows(counts, [F.desc("incidents"), F.asc("city")]).select("city", "incidents", "rank")


CITY_COUNTS_SQL = with_enriched("""
SELECT city, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS INTEGER) AS rank
FROM e WHERE city IS NOT NULL GROUP BY city""")


def severity_counts(enriched: DataFrame) -> DataFrame:
    """Low, Medium, High in level order; null count when a level has no row."""
    spark = enriched.sparkSession
    counts = (enriched.where(F.col("severity_ord").isNotNull())
              .groupBy("severity").agg(F.count(F.lit(1)).alias("incidents")))
    return (domains.severity_domain(spark)
            .join(F.broadcast(counts), "severity", "left")
            .select("severity", "severity_ord", "incidents").orderBy("severity_ord"))


SEVERITY_COUNTS_SQL = with_enriched("""
SELECT d.severity, d.severity_ord, c.incidents
FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) d(severity, severity_ord)
LEFT JOIN (SELECT severity, count(*) AS incidents FROM e GROUP BY severity) c
  ON c.severity = d.severity""")


def dow_counts(enriched: DataFrame) -> DataFrame:
    spark = enriched.sparkSession
    counts = (enriched.where(F.col("dow_num").isNotNull())
              .groupBy("dow_num").agg(F.count(F.lit(1)).alias("incidents")))
    return (domains.weekday_domain(spark)
            .join(F.broadcast(counts), "dow_num", "left")
            .select("dow", "dow_num", "incidents").orderBy("dow_num"))


DOW_COUNTS_SQL = with_enriched("""
SELECT d.dow, d.dow_num, c.incidents
FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3),
             ('Friday', 4), ('Saturday', 5), ('Sunday', 6)) d(dow, dow_num)
LEFT JOIN (SELECT dow_num, count(*) AS incidents FROM e WHERE date IS NOT NULL GROUP BY dow_num) c
  ON c.dow_num = d.dow_num""")


def hour_counts(enriched: DataFrame) -> DataFrame:
    spark = enriched.sparkSession
    counts = (enriched.where(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("incidents")))
    return (domains.hour_domain(spark)
            .join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("incidents", F.lit(0)).alias("incidents")).orderBy("hour"))


HOUR_COUNTS_SQL = with_enriched("""
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(c.incidents, 0) AS incidents
FROM range(24) h(hour)
LEFT JOIN (SELECT hour, count(*) AS incidents FROM e WHERE hour IS NOT NULL GROUP BY hour) c
  ON c.hour = h.hour""")


def time_block_share(enriched: DataFrame) -> DataFrame:
    """Rows and percent of all rows per block; percent rounded to 1 dp, half to even.

    One aggregate computes the four block counts and the total together, so
    no second pass and no window are needed for the denominator.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col("time_block") == b).alias(f"_b{i}") for i, b in enumerate(TIME_BLOCKS)]
    totals = enriched.agg(*aggs)
    stacked = totals.select(
        "_total",
        F.inline(F.array(*[
            F.struct(F.lit(b).alias("time_block"), F.lit(i + 1).alias("block_ord"),
                     F.col(f"_b{i}").alias("n"))
            for i, b in enumerate(TIME_BLOCKS)])))
    inc = F.when(F.col("n") > 0, F.col("n"))
    return stacked.select(
        "time_block", F.col("block_ord").cast("int").alias("block_ord"),
        inc.alias("incidents"),
        F.bround(F.try_divide(100.0 * inc, F.col("_total")), 1).alias("percent"),
    )


TIME_BLOCK_SHARE_SQL = with_enriched("""
SELECT d.time_block, d.block_ord, c.incidents,
       round_even(100.0 * c.incidents / (SELECT count(*) FROM e), 1) AS percent
FROM (VALUES ('Morning', 1), ('Afternoon', 2), ('Evening', 3), ('Night', 4)) d(time_block, block_ord)
LEFT JOIN (SELECT time_block, count(*) AS incidents FROM e GROUP BY time_block) c
  ON c.time_block = d.time_block""")


def yearly_totals(enriched: DataFrame) -> DataFrame:
    return _count_by(enriched, "year").select(F.col("year").cast("int"), "incidents")


YEARLY_TOTALS_SQL = with_enriched("""
SELECT year, count(*) AS incidents FROM e WHERE year IS NOT NULL GROUP BY year""")


def arrest_split(enriched: DataFrame) -> DataFrame:
    return _count_by(enriched, "arrest_made")


ARREST_SPLIT_SQL = with_enriched("""
SELECT arrest_made, count(*) AS incidents FROM e WHERE arrest_made IS NOT NULL GROUP BY arrest_made""")


def monthly_trend(enriched: DataFrame) -> DataFrame:
    return _count_by(enriched, "year_month")


MONTHLY_TREND_SQL = with_enriched("""
SELECT year_month, count(*) AS incidents FROM e WHERE year_month IS NOT NULL GROUP BY year_month""")


def monthly_stats(enriched: DataFrame) -> DataFrame:
    """Mean, min and max of the monthly counts (months with rows only)."""
    monthly = monthly_trend(enriched)
    return monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("incidents").alias("mean_incidents"),
        F.min("incidents").alias("min_incidents"),
        F.max("incidents").alias("max_incidents"),
    )


MONTHLY_STATS_SQL = with_enriched("""
SELECT count(*) AS months, avg(incidents) AS mean_incidents,
       min(incidents) AS min_incidents, max(incidents) AS max_incidents
FROM (SELECT year_month, count(*) AS incidents FROM e WHERE year_month IS NOT NULL GROUP BY year_month)""")


def geo_city_summary(enriched: DataFrame) -> DataFrame:
    """Per city: reports with an id, mean coordinates, high-severity share, arrest rate."""
    return (enriched.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("crime_id").alias("incidents"),
        F.avg("latitude").alias("lat"),
        F.avg("longitude").alias("lon"),
        (F.count_if(F.col("severity") == "High") / F.count(F.lit(1))).alias("high_sev_share"),
        F.avg("arrest_flag").alias("arrest_rate"),
    ))


GEO_CITY_SUMMARY_SQL = with_enriched("""
SELECT city, count(crime_id) AS incidents, avg(latitude) AS lat, avg(longitude) AS lon,
       sum(CASE WHEN severity = 'High' THEN 1 ELSE 0 END) / count(*) AS high_sev_share,
       sum(arrest_flag) / count(*) AS arrest_rate
FROM e WHERE city IS NOT NULL GROUP BY city""")


def _arrest_rates(enriched: DataFrame, key: str) -> DataFrame:
    return (enriched.where(F.col(key).isNotNull()).groupBy(key)
            .agg((100.0 * F.sum("arrest_flag") / F.count(F.lit(1))).alias("_rate")))


def arrest_rate_by_type(enriched: DataFrame) -> DataFrame:
    rates = _arrest_rates(enriched, "crime_type")
    return (rank_rows(rates, [F.desc("_rate"), F.asc("crime_type")])
            .select("crime_type", F.bround("_rate", 1).alias("arrest_rate_pct"), "rank"))


ARREST_RATE_BY_TYPE_SQL = with_enriched("""
SELECT crime_type, round_even(100.0 * sum(arrest_flag) / count(*), 1) AS arrest_rate_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * sum(arrest_flag) / count(*) DESC, crime_type) AS INTEGER) AS rank
FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type""")


def arrest_rate_by_city(enriched: DataFrame) -> DataFrame:
    rates = _arrest_rates(enriched, "city")
    return (rank_rows(rates, [F.asc("_rate"), F.asc("city")])
            .select("city", F.bround("_rate", 1).alias("arrest_rate_pct"), "rank"))


ARREST_RATE_BY_CITY_SQL = with_enriched("""
SELECT city, round_even(100.0 * sum(arrest_flag) / count(*), 1) AS arrest_rate_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * sum(arrest_flag) / count(*), city) AS INTEGER) AS rank
FROM e WHERE city IS NOT NULL GROUP BY city""")


def mode_type_by_city(enriched: DataFrame) -> DataFrame:
    """Most common crime type per city, ties to the code-point smallest type.

    Counts per (city, type) are pre-aggregated map-side, then one row per
    city keeps the minimum of (-count, type): no window over a hot city.
    """
    pairs = (enriched.where(F.col("city").isNotNull()).groupBy("city", "crime_type")
             .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("crime_type").isNotNull(), F.struct((-F.col("n")).alias("neg"), "crime_type")))
    per_city = pairs.groupBy("city").agg(best.alias("_best"), F.sum("n").alias("city_rows"))
    return per_city.where(F.col("_best").isNotNull()).select(
        "city", F.col("_best.crime_type").alias("top_type"),
        (-F.col("_best.neg")).alias("top_type_rows"), "city_rows")


MODE_TYPE_BY_CITY_SQL = with_enriched("""
WITH p AS (SELECT city, crime_type, count(*) AS n FROM e WHERE city IS NOT NULL GROUP BY city, crime_type),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, crime_type) AS rn
      FROM p WHERE crime_type IS NOT NULL)
SELECT r.city, r.crime_type AS top_type, r.n AS top_type_rows,
       (SELECT sum(n) FROM p WHERE p.city = r.city) AS city_rows
FROM r WHERE rn = 1""")


def city_month_trend(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("city").isNotNull() & F.col("year_month").isNotNull())
            .groupBy("city", "year_month")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum("arrest_flag").cast("long").alias("arrests")))


CITY_MONTH_TREND_SQL = with_enriched("""
SELECT city, year_month, count(*) AS incidents, sum(arrest_flag) AS arrests
FROM e WHERE city IS NOT NULL AND year_month IS NOT NULL GROUP BY city, year_month""")


def arrest_rate_by_city_type(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("city").isNotNull() & F.col("crime_type").isNotNull())
            .groupBy("city", "crime_type")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum("arrest_flag").cast("long").alias("arrests"))
            .withColumn("arrest_rate_pct", F.bround(100.0 * F.col("arrests") / F.col("incidents"), 1)))


ARREST_RATE_BY_CITY_TYPE_SQL = with_enriched("""
SELECT city, crime_type, count(*) AS incidents, sum(arrest_flag) AS arrests,
       round_even(100.0 * sum(arrest_flag) / count(*), 1) AS arrest_rate_pct
FROM e WHERE city IS NOT NULL AND crime_type IS NOT NULL GROUP BY city, crime_type""")


def location_hotspots(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` locations per city by rows, ties by location in code-point order.

    A city can hold a large share of all rows and many locations, so the
    per-city ranking is salted on the location (see ``top_k_per_group``).
    """
    pairs = (enriched.where(F.col("city").isNotNull() & F.col("location").isNotNull())
             .groupBy("city", "location").agg(F.count(F.lit(1)).alias("incidents")))
    totals = pairs.groupBy("city").agg(F.sum("incidents").alias("_city_rows"))
    top = top_k_per_group(pairs, "city", [F.desc("incidents"), F.asc("location")], k,
                          salt_col="location")
    return (top.join(totals, "city")
            .select("city", "rank", "location", "incidents",
                    (F.col("incidents") / F.col("_city_rows")).alias("share")))


LOCATION_HOTSPOTS_SQL = with_enriched("""
WITH p AS (SELECT city, location, count(*) AS incidents FROM e
           WHERE city IS NOT NULL AND location IS NOT NULL GROUP BY city, location),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY incidents DESC, location) AS INTEGER) AS rank,
             incidents / sum(incidents) OVER (PARTITION BY city) AS share FROM p)
SELECT city, rank, location, incidents, share FROM r WHERE rank <= 10""")

