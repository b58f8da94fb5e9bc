"""Headline figures, latest-activity KPIs and argmax labels.

Scalars come from global aggregates (partial per task, one tiny final
merge); "latest" and "top" picks are ``max``/``min`` over structs whose
field order encodes the tie rules, so no sort of the data is needed.
Several scalars from different aggregates are combined by a union of
labelled rows, never by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import TIME_BLOCKS, WEEKDAYS
from blotter.functions.text import text_or_empty
from blotter.operators import counts
from blotter.operators.enrich import with_enriched
from blotter.session import materialize

LATEST_FIELDS = ["crime_id", "date", "time_str", "hour", "minute", "city", "location",
                 "crime_type", "severity"]


def _latest_struct(enriched: DataFrame) -> Column:
    """max over rows with date and hour of (date, hour, minute, crime_id, ...), nulls lowest."""
    key = F.struct("date", "hour", "minute", "crime_id", "time_str", "city", "location",
                   "crime_type", "severity")
    return F.max(F.when(F.col("date").isNotNull() & F.col("hour").isNotNull(), key))


def latest_incident(enriched: DataFrame) -> DataFrame:
    """The most recent report by (date, hour, minute), ties to the greatest crime_id."""
    latest = enriched.agg(_latest_struct(enriched).alias("_l"))
    return latest.where(F.col("_l").isNotNull()).select(*[F.col(f"_l.{c}").alias(c) for c in LATEST_FIELDS])


LATEST_INCIDENT_SQL = with_enriched("""
SELECT DISTINCT crime_id, date, time_str, hour, minute, city, location, crime_type, severity
FROM (SELECT *, max(struct_pack(date, hour, minute, cid := coalesce(crime_id, ''), crime_id)) OVER () AS mx,
             struct_pack(date, hour, minute, cid := coalesce(crime_id, ''), crime_id) AS me
      FROM e WHERE date IS NOT NULL AND hour IS NOT NULL)
WHERE me = mx""")


def _kpi(order: int, metric: Column, value: Column) -> list[Column]:
    return [F.lit(order).alias("_ord"), metric.alias("metric"), value.cast("string").alias("value")]


def _latest_text(latest: Column) -> Column:
    return F.concat(text_or_empty(latest["crime_type"]), F.lit(" @ "), text_or_empty(latest["city"]),
                    F.lit(" ("), text_or_empty(latest["location"]), F.lit(") on "),
                    text_or_empty(F.date_format(latest["date"], "yyyy-MM-dd")), F.lit(" "),
                    text_or_empty(latest["time_str"]))


def live_feed_kpis(enriched: DataFrame) -> DataFrame:
    """Five rows (metric, value): totals, latest-year rows, top type, cities, latest report."""
    # All counts come from one small table; the latest report has a scan of its own, as a
    # maximum over text beside grouping keys would sort the incidents.  It reads the last day only.
    groups = materialize(enriched.groupBy("city", "crime_type", "year").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("hour").isNotNull(), F.col("date"))).alias("last_day")), "kpi-counts")
    last_day = groups.agg(F.max("last_day")).first()[0]
    count_kpis = groups.agg(F.sum("n").alias("total"), F.count_distinct("city").alias("cities")).select(F.inline(F.array(
        F.struct(*_kpi(1, F.lit("Total incidents (all years)"), F.coalesce("total", F.lit(0)))),
        F.struct(*_kpi(4, F.lit("Cities covered"), F.col("cities"))))))
    latest_kpi = enriched.where(F.col("date") == F.lit(last_day).cast("date")).agg(_latest_struct(enriched).alias("latest")).select(*_kpi(
        5, F.lit("Most recent incident"), F.when(F.col("latest").isNotNull(), _latest_text(F.col("latest")))))
    latest_year = (groups.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("n").alias("incidents"))
                   .agg(F.max(F.struct("year", "incidents")).alias("y")))
    year_kpi = latest_year.where(F.col("y").isNotNull()).select(*_kpi(
        2, F.concat(F.lit("Incidents reported in "), F.col("y.year").cast("string")), F.col("y.incidents")))
    top = (groups.where(F.col("crime_type").isNotNull()).groupBy("crime_type").agg(F.sum("n").alias("n"))
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), "crime_type")).alias("t")))
    top_kpi = top.select(*_kpi(3, F.lit("Most common crime type"), F.when(
        F.col("t").isNotNull(),
        F.concat(F.col("t.crime_type"), F.lit(" ("), (-F.col("t.neg")).cast("string"), F.lit(")")))))
    return (count_kpis.unionByName(latest_kpi).unionByName(year_kpi).unionByName(top_kpi)
            .orderBy("_ord").select("metric", "value"))


LIVE_FEED_KPIS_SQL = with_enriched("""
, lt AS (SELECT * FROM e WHERE date IS NOT NULL AND hour IS NOT NULL
         ORDER BY date DESC, hour DESC, minute DESC, crime_id DESC NULLS LAST LIMIT 1),
ty AS (SELECT crime_type, count(*) AS n FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type
       ORDER BY n DESC, crime_type LIMIT 1),
yy AS (SELECT year, count(*) AS n FROM e WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 1)
SELECT 'Total incidents (all years)' AS metric, CAST((SELECT count(*) FROM e) AS VARCHAR) AS value
UNION ALL SELECT 'Incidents reported in ' || year, CAST(n AS VARCHAR) FROM yy
UNION ALL SELECT 'Most common crime type', crime_type || ' (' || n || ')' FROM ty
UNION ALL SELECT 'Cities covered', CAST((SELECT count(DISTINCT city) FROM e) AS VARCHAR)
UNION ALL SELECT 'Most recent incident',
  coalesce(crime_type, '') || ' @ ' || coalesce(city, '') || ' (' || coalesce(location, '') || ') on '
  || coalesce(strftime(date, '%Y-%m-%d'), '') || ' ' || coalesce(time_str, '') FROM lt""".replace("\n, lt", "WITH lt", 1))


def headline_kpis(enriched: DataFrame) -> DataFrame:
    """One row: incidents, cities, crime types, arrest rate, high share, first and last year."""
    return enriched.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("crime_type").alias("crime_types"),
        F.avg("arrest_flag").alias("arrest_rate"),
        F.try_divide(F.count_if(F.col("severity") == "High"), F.count(F.lit(1))).alias("high_share"),
        F.year(F.min("date")).alias("first_year"),
        F.year(F.max("date")).alias("last_year"),
    )


HEADLINE_KPIS_SQL = with_enriched("""
SELECT count(*) AS incidents, count(DISTINCT city) AS cities, count(DISTINCT crime_type) AS crime_types,
       sum(arrest_flag) / nullif(count(*), 0) AS arrest_rate,
       count(*) FILTER (WHERE severity = 'High') / nullif(count(*), 0) AS high_share,
       CAST(year(min(date)) AS INTEGER) AS first_year, CAST(year(max(date)) AS INTEGER) AS last_year
FROM e""")


def peak_periods(enriched: DataFrame) -> DataFrame:
    """Peak weekday, peak hour (two digits) and dominant block, with their counts."""
    day = counts.dow_counts(enriched).agg(
        F.max(F.struct(F.coalesce("incidents", F.lit(0)).alias("n"), (-F.col("dow_num")).alias("o"),
                       F.col("dow").alias("label"))).alias("p"))
    hour = counts.hour_counts(enriched).agg(
        F.max(F.struct(F.col("incidents").alias("n"), (-F.col("hour")).alias("o"),
                       F.format_string("%02d", "hour").alias("label"))).alias("p"))
    block = counts.time_block_share(enriched).agg(
        F.max(F.struct(F.coalesce("percent", F.lit(-1.0)).alias("pct"), (-F.col("block_ord")).alias("o"),
                       F.coalesce("incidents", F.lit(0)).alias("n"),
                       F.col("time_block").alias("label"))).alias("p"))

    def row(df, name):
        return df.select(F.lit(name).alias("period"),
                         F.when(F.col("p.n") > 0, F.col("p.label")).alias("label"),
                         F.col("p.n").cast("long").alias("incidents"))

    return row(day, "day").unionByName(row(hour, "hour")).unionByName(row(block, "block"))


PEAK_PERIODS_SQL = with_enriched(f"""
, d AS (SELECT dow_num, count(*) AS n FROM e WHERE dow_num IS NOT NULL GROUP BY dow_num),
h AS (SELECT hour, count(*) AS n FROM e WHERE hour IS NOT NULL GROUP BY hour),
b AS (SELECT time_block, count(*) AS n, round_even(100.0 * count(*) / (SELECT count(*) FROM e), 1) AS pct,
             CASE time_block WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 ELSE 4 END AS o
      FROM e GROUP BY time_block)
SELECT 'day' AS period,
       (SELECT CASE WHEN n > 0 THEN list_extract({WEEKDAYS!r}, dow_num + 1) END FROM d ORDER BY n DESC, dow_num LIMIT 1) AS label,
       (SELECT n FROM d ORDER BY n DESC, dow_num LIMIT 1) AS incidents
UNION ALL
SELECT 'hour', (SELECT CASE WHEN n > 0 THEN lpad(CAST(hour AS VARCHAR), 2, '0') END FROM h ORDER BY n DESC, hour LIMIT 1),
       (SELECT n FROM h ORDER BY n DESC, hour LIMIT 1)
UNION ALL
SELECT 'block', (SELECT CASE WHEN n > 0 THEN time_block END FROM b ORDER BY pct DESC, o LIMIT 1),
       (SELECT n FROM b ORDER BY pct DESC, o LIMIT 1)""".replace("\n, d AS", "WITH d AS", 1))


def rate_extremes(enriched: DataFrame) -> DataFrame:
    """Best and worst crime type, lowest and highest city by arrest rate."""
    by_type = counts.arrest_rate_by_type(enriched)
    by_city = counts.arrest_rate_by_city(enriched)

    def ends(df, key, first_name, last_name):
        pick = F.struct(F.col(key).alias("name"), "arrest_rate_pct")
        agg = df.agg(F.min_by(pick, "rank").alias("f"), F.max_by(pick, "rank").alias("l"))
        return agg.where(F.col("f").isNotNull()).select(F.inline(F.array(
            F.struct(F.lit(first_name).alias("extreme"), F.col("f.name").alias("name"),
                     F.col("f.arrest_rate_pct").alias("arrest_rate_pct")),
            F.struct(F.lit(last_name).alias("extreme"), F.col("l.name").alias("name"),
                     F.col("l.arrest_rate_pct").alias("arrest_rate_pct")))))

    return (ends(by_type, "crime_type", "best_type", "worst_type")
            .unionByName(ends(by_city, "city", "lowest_city", "highest_city")))


RATE_EXTREMES_SQL = with_enriched("""
, t AS (SELECT crime_type AS name, 100.0 * sum(arrest_flag) / count(*) AS r FROM e
        WHERE crime_type IS NOT NULL GROUP BY crime_type),
c AS (SELECT city AS name, 100.0 * sum(arrest_flag) / count(*) AS r FROM e
      WHERE city IS NOT NULL GROUP BY city)
SELECT 'best_type' AS extreme, name, round_even(r, 1) AS arrest_rate_pct FROM (SELECT * FROM t ORDER BY r DESC, name LIMIT 1)
UNION ALL SELECT 'worst_type', name, round_even(r, 1) FROM (SELECT * FROM t ORDER BY r ASC, name DESC LIMIT 1)
UNION ALL SELECT 'lowest_city', name, round_even(r, 1) FROM (SELECT * FROM c ORDER BY r ASC, name LIMIT 1)
UNION ALL SELECT 'highest_city', name, round_even(r, 1) FROM (SELECT * FROM c ORDER BY r DESC, name DESC LIMIT 1)
""".replace("\n, t AS", "WITH t AS", 1))


def top3_types(enriched: DataFrame) -> DataFrame:
    """The three most frequent crime types (distributed top-k, no full sort)."""
    typed = (enriched.where(F.col("crime_type").isNotNull()).groupBy("crime_type")
             .agg(F.count(F.lit(1)).alias("incidents")))
    top = typed.orderBy(F.desc("incidents"), F.asc("crime_type")).limit(3)
    return counts.rank_rows(top, [F.desc("incidents"), F.asc("crime_type")]).select(
        "rank", "crime_type", "incidents")


TOP3_TYPES_SQL = with_enriched("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, crime_type) AS INTEGER) AS rank,
       crime_type, count(*) AS incidents
FROM e WHERE crime_type IS NOT NULL GROUP BY crime_type
ORDER BY incidents DESC, crime_type LIMIT 3""")
