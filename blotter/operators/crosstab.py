"""Cross-tabulations and composition shares.

Wide tables (weekday x hour) are one hash aggregate with one conditional
count per column, which stays inside whole-stage code generation; long
tables (year x month, year x type, city x type) are completed to the full
grid (see ``grid.complete_grid``) and shares use the row total of the same
aggregate.  Percentages are rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import domains
from blotter.functions.calendar import MONTHS
from blotter.operators.enrich import with_enriched
from blotter.operators.grid import complete_grid
from blotter.operators.ranking import rank_rows

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def heatmap_dow_hour(enriched: DataFrame) -> DataFrame:
    """Seven weekday rows by 24 hour columns of reports with an id.

    An empty cell is 0; a weekday without any counted row is null throughout.
    """
    spark = enriched.sparkSession
    # Count (weekday, hour) cells first: the parsed fields are computed once per row, and the
    # aggregate (at most 8 x 25 groups) is combined map-side before the shuffle.
    cells = (enriched.where(F.col("crime_id").isNotNull())
             .groupBy("dow_num", "hour").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("dow_num").isNotNull() & F.col("hour").isNotNull()))
    wide = cells.groupBy("dow_num").agg(
        *[F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).alias(c)
          for h, c in enumerate(HOUR_COLUMNS)])
    return (domains.weekday_domain(spark)
            .join(F.broadcast(wide), "dow_num", "left")
            .select("dow", "dow_num", *HOUR_COLUMNS).orderBy("dow_num"))


HEATMAP_DOW_HOUR_SQL = with_enriched(f"""
SELECT d.dow, d.dow_num, {', '.join(f'c.{c}' for c in HOUR_COLUMNS)}
FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3),
             ('Friday', 4), ('Saturday', 5), ('Sunday', 6)) d(dow, dow_num)
LEFT JOIN (SELECT dow_num, {', '.join(f'count(*) FILTER (WHERE hour = {h}) AS {c}' for h, c in enumerate(HOUR_COLUMNS))}
           FROM e WHERE crime_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
           GROUP BY dow_num) c ON c.dow_num = d.dow_num""")


def year_month_matrix(enriched: DataFrame) -> DataFrame:
    """Long form: 12 rows (month 1..12) for every year with a dated row, 0 fill."""
    per_year = enriched.where(F.col("year").isNotNull()).groupBy("year").agg(
        *[F.count_if(F.col("month") == m).alias(f"_m{m}") for m in range(1, 13)])
    cells = F.array(*[
        F.struct(F.lit(m).alias("month"), F.lit(MONTHS[m - 1]).alias("month_name"),
                 F.col(f"_m{m}").alias("incidents"))
        for m in range(1, 13)])
    return per_year.select(F.col("year").cast("int").alias("year"), F.inline(cells)).select(
        F.col("month").cast("int"), "month_name", "year", "incidents")


YEAR_MONTH_MATRIX_SQL = with_enriched("""
SELECT CAST(m.month AS INTEGER) AS month, strftime(make_date(2000, CAST(m.month AS INTEGER), 1), '%b') AS month_name,
       y.year, coalesce(c.incidents, 0) AS incidents
FROM (SELECT DISTINCT year FROM e WHERE year IS NOT NULL) y
CROSS JOIN range(1, 13) m(month)
LEFT JOIN (SELECT year, month, count(*) AS incidents FROM e WHERE year IS NOT NULL GROUP BY year, month) c
  ON c.year = y.year AND c.month = m.month""")


def type_share_by_year(enriched: DataFrame) -> DataFrame:
    """Percent share of each crime type within each year (every year x type pair)."""
    counted = enriched.where(F.col("crime_id").isNotNull() & F.col("date").isNotNull()
                             & F.col("crime_type").isNotNull())
    pairs = counted.groupBy("year", "crime_type").agg(F.count(F.lit(1)).alias("incidents"))
    full = complete_grid(pairs, "year", "crime_type", "incidents")
    total = F.sum("incidents").over(Window.partitionBy("year"))
    return full.select(
        F.col("year").cast("int"), "crime_type", "incidents",
        F.bround(100.0 * F.col("incidents") / total, 1).alias("share_pct"))


TYPE_SHARE_BY_YEAR_SQL = with_enriched("""
WITH c AS (SELECT year, crime_type, count(*) AS n FROM e
           WHERE crime_id IS NOT NULL AND date IS NOT NULL AND crime_type IS NOT NULL
           GROUP BY year, crime_type),
g AS (SELECT y.year, t.crime_type, coalesce(c.n, 0) AS incidents
      FROM (SELECT DISTINCT year FROM c) y CROSS JOIN (SELECT DISTINCT crime_type FROM c) t
      LEFT JOIN c ON c.year = y.year AND c.crime_type = t.crime_type)
SELECT year, crime_type, incidents,
       round_even(100.0 * incidents / sum(incidents) OVER (PARTITION BY year), 1) AS share_pct
FROM g""")


def severity_share_by_type(enriched: DataFrame) -> DataFrame:
    """Low / Medium / High percent within each type; other severities leave the denominator."""
    counted = enriched.where(F.col("crime_id").isNotNull() & F.col("crime_type").isNotNull())
    per_type = counted.groupBy("crime_type").agg(
        F.count_if(F.col("severity") == "Low").alias("_low"),
        F.count_if(F.col("severity") == "Medium").alias("_med"),
        F.count_if(F.col("severity") == "High").alias("_high"),
        F.count("severity").alias("_rated"),
    ).where(F.col("_rated") > 0)
    total = F.col("_low") + F.col("_med") + F.col("_high")

    def share(c):
        return F.when(total > 0, 100.0 * F.col(c) / total)

    shares = per_type.select("crime_type", share("_low").alias("_l"), share("_med").alias("_m"),
                             share("_high").alias("_h"))
    ranked = rank_rows(shares, [F.desc_nulls_last("_h"), F.asc("crime_type")])
    return ranked.select("crime_type", F.bround("_l", 1).alias("low_pct"),
                         F.bround("_m", 1).alias("medium_pct"), F.bround("_h", 1).alias("high_pct"),
                         "rank")


SEVERITY_SHARE_BY_TYPE_SQL = with_enriched("""
WITH c AS (SELECT crime_type,
             count(*) FILTER (WHERE severity = 'Low') AS lo,
             count(*) FILTER (WHERE severity = 'Medium') AS me,
             count(*) FILTER (WHERE severity = 'High') AS hi,
             count(severity) AS rated
           FROM e WHERE crime_id IS NOT NULL AND crime_type IS NOT NULL GROUP BY crime_type),
s AS (SELECT crime_type,
        CASE WHEN lo + me + hi > 0 THEN 100.0 * lo / (lo + me + hi) END AS l,
        CASE WHEN lo + me + hi > 0 THEN 100.0 * me / (lo + me + hi) END AS m,
        CASE WHEN lo + me + hi > 0 THEN 100.0 * hi / (lo + me + hi) END AS h
      FROM c WHERE rated > 0)
SELECT crime_type, round_even(l, 1) AS low_pct, round_even(m, 1) AS medium_pct,
       round_even(h, 1) AS high_pct,
       CAST(row_number() OVER (ORDER BY h DESC NULLS LAST, crime_type) AS INTEGER) AS rank
FROM s""")


def city_type_counts(enriched: DataFrame) -> DataFrame:
    """Sparse counts n(city, type) of reports with id, city and type."""
    counted = enriched.where(F.col("crime_id").isNotNull() & F.col("city").isNotNull()
                             & F.col("crime_type").isNotNull())
    return counted.groupBy("city", "crime_type").agg(F.count(F.lit(1)).alias("incidents"))


def city_type_shares(enriched: DataFrame) -> DataFrame:
    """Full city x type grid with unrounded shares (column ``share``)."""
    full = complete_grid(city_type_counts(enriched), "city", "crime_type", "incidents")
    total = F.sum("incidents").over(Window.partitionBy("city"))
    return full.select("city", "crime_type", "incidents", (F.col("incidents") / total).alias("share"))


def city_type_profile(enriched: DataFrame) -> DataFrame:
    """Crime-type mix of each city as fractions rounded to 3 dp."""
    return city_type_shares(enriched).withColumn("share", F.bround("share", 3))


CITY_TYPE_PROFILE_SQL = with_enriched("""
WITH c AS (SELECT city, crime_type, count(*) AS n FROM e
           WHERE crime_id IS NOT NULL AND city IS NOT NULL AND crime_type IS NOT NULL
           GROUP BY city, crime_type),
g AS (SELECT y.city, t.crime_type, coalesce(c.n, 0) AS incidents
      FROM (SELECT DISTINCT city FROM c) y CROSS JOIN (SELECT DISTINCT crime_type FROM c) t
      LEFT JOIN c ON c.city = y.city AND c.crime_type = t.crime_type)
SELECT city, crime_type, incidents,
       round_even(incidents / sum(incidents) OVER (PARTITION BY city), 3) AS share
FROM g""")
