"""Incident table for publication, in which no report stands out.

A report is released once at least four others are alike in place, month and
type.  Reports too rare for that lose first their block, then their month, and are
withheld if they still stand out.  Every step counts grouped rows, so the incidents
themselves only meet small tables of what is common enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.operators.conform import CONFORM_INCIDENTS_SQL
from blotter.operators.lookups import sized_broadcast
from blotter.session import materialize, small_tasks

MIN_ALIKE = 5
RELEASED_COLUMNS = ["city", "region", "block", "year", "month", "time_block", "crime_type", "category", "severity",
                    "arrest_made"]
_YEAR = ["city", "crime_type", "year"]
_MONTH = [*_YEAR, "month"]


def public_incidents(conformed: DataFrame) -> DataFrame:
    """Released rows of ``conformed`` (one per report); see the module for what is left out of them."""
    street = F.regexp_replace("location", r"^([0-9]*?)[0-9]{1,2} ", "$1XX ")
    rows = conformed.dropna(subset=["date", "city", "crime_type"]).select(
        "city", "region", street.alias("block"), F.year("date").alias("year"), F.month("date").alias("month"),
        calendar.time_block(F.col("hour")).alias("time_block"), "crime_type", "category", "severity", "arrest_made")
    with small_tasks(conformed.sparkSession):
        blocks = materialize(rows.groupBy(*_MONTH, "block").agg(F.count(F.lit(1)).alias("n")), "release-blocks")
    rare = F.col("n") < MIN_ALIKE
    months = materialize(blocks.where(rare).groupBy(*_MONTH).agg(F.sum("n").alias("n")), "release-months")
    years = months.where(rare).groupBy(*_YEAR).agg(F.sum("n").alias("n"))

    def common(counted: DataFrame, name: str) -> DataFrame:
        return sized_broadcast(counted.where(~rare).drop("n").withColumn(name, F.lit(True)))

    # Null blocks are alike, so a stand-in that no text equals joins them.
    key = F.struct(F.col("block").isNull().alias("none"), F.coalesce("block", F.lit("")).alias("text"))
    marked = (rows.withColumn("_block", key)
              .join(common(blocks.withColumn("_block", key).drop("block"), "_by_block"), [*_MONTH, "_block"], "left")
              .join(common(months, "_by_month"), _MONTH, "left")
              .join(common(years, "_by_year"), _YEAR, "left"))
    released = marked.where("_by_block OR _by_month OR _by_year")
    return released.withColumns({
        "block": F.when(F.col("_by_block"), F.col("block")),
        "month": F.when(F.col("_by_block") | F.col("_by_month"), F.col("month")),
    }).select(*RELEASED_COLUMNS)


PUBLIC_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT *, year(date) AS year, month(date) AS month,
         regexp_replace(location, '^([0-9]*?)[0-9]{{1,2}} ', '\\1XX ') AS block,
         CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_block
  FROM ({CONFORM_INCIDENTS_SQL}) WHERE date IS NOT NULL AND city IS NOT NULL AND crime_type IS NOT NULL),
a AS (SELECT *, count(*) OVER (PARTITION BY city, crime_type, year, month, block) AS n FROM r),
b AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY city, crime_type, year, month) AS n FROM a WHERE n < {MIN_ALIKE}),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY city, crime_type, year) AS n FROM b WHERE n < {MIN_ALIKE}),
o AS (SELECT * REPLACE (block AS block) FROM a WHERE n >= {MIN_ALIKE}
      UNION ALL BY NAME SELECT * REPLACE (NULL AS block) FROM b WHERE n >= {MIN_ALIKE}
      UNION ALL BY NAME SELECT * REPLACE (NULL AS block, NULL AS month) FROM c WHERE n >= {MIN_ALIKE})
SELECT {', '.join(RELEASED_COLUMNS)} FROM o"""
