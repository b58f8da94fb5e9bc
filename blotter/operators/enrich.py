"""Parse and enrich raw incident rows.

One output row per input row.  Null tokens become null in every text column,
other text is kept exactly.  Derived fields: date (``yyyy-MM-dd`` else
``MM/dd/yyyy``), hour and minute (``H:m``), year, month, month_name,
year_month, dow, dow_num (Monday 0), is_weekend, time_block (null hour is
Night), arrest_flag (exactly ``Arrest Made``) and severity_ord (Low 1,
Medium 2, High 3, exact case).  All expressions are built-ins, so the whole
step fuses into the scan's code-generated stage and column pruning reaches
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.text import NULL_TOKENS, null_token_to_null
from blotter.schema import INCIDENT_COLUMNS, INCIDENTS

TEXT_COLUMNS = [f.name for f in INCIDENTS.fields if f.dataType.simpleString() == "string"]

ENRICHED_COLUMNS = INCIDENT_COLUMNS + [
    "date", "hour", "minute", "year", "month", "month_name", "dow", "dow_num",
    "year_month", "is_weekend", "time_block", "arrest_flag", "severity_ord",
]


def enrich(raw: DataFrame, *kept: Column) -> DataFrame:
    """Every raw incident row with its parsed and derived fields, and the ``kept`` columns of the row as stored."""
    clean = raw.select(*[null_token_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in INCIDENT_COLUMNS],
                       *([F.struct(*kept).alias("_kept")] if kept else []))
    date = calendar.parse_date(F.col("date_str"))
    hour = calendar.parse_hour(F.col("time_str"))
    minute = calendar.parse_minute(F.col("time_str"))
    parsed = clean.select("*", date.alias("date"), hour.alias("hour"), minute.alias("minute"))
    d = F.col("date")
    sev = F.col("severity")
    return parsed.select(
        *INCIDENT_COLUMNS, "date", "hour", "minute",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        calendar.month_name(d).alias("month_name"),
        calendar.weekday_name(d).alias("dow"),
        F.weekday(d).alias("dow_num"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.coalesce(F.weekday(d) >= 5, F.lit(False)).alias("is_weekend"),
        calendar.time_block(F.col("hour")).alias("time_block"),
        F.coalesce(F.col("arrest_made") == "Arrest Made", F.lit(False)).cast("int").alias("arrest_flag"),
        F.when(sev == "Low", 1).when(sev == "Medium", 2).when(sev == "High", 3).alias("severity_ord"),
        *(["_kept.*"] if kept else []),
    )


def _sql_token_list() -> str:
    return ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _sql_clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_sql_token_list()}) THEN NULL ELSE {c} END AS {c}"


# DuckDB statement of the enrich step over a table named ``incidents``; the
# summary queries' reference SQL builds on it.
ENRICHED_INCIDENTS_SQL = f"""
WITH tok AS (
  SELECT {', '.join(_sql_clean(c) if c in TEXT_COLUMNS else c for c in INCIDENT_COLUMNS)}
  FROM incidents
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_str, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN CAST(try_strptime(date_str, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_str, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match(time_str, '[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND TRY_CAST(split_part(time_str, ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) <= 59
         THEN TRY_CAST(split_part(time_str, ':', 1) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(time_str, '[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND TRY_CAST(split_part(time_str, ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) <= 59
         THEN TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) END AS minute
  FROM tok
)
SELECT *,
  CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month,
  strftime(date, '%b') AS month_name,
  strftime(date, '%A') AS dow,
  CAST(isodow(date) - 1 AS INTEGER) AS dow_num,
  strftime(date, '%Y-%m') AS year_month,
  coalesce(isodow(date) >= 6, false) AS is_weekend,
  CASE WHEN hour >= 5 AND hour < 12 THEN 'Morning'
       WHEN hour >= 12 AND hour < 17 THEN 'Afternoon'
       WHEN hour >= 17 AND hour < 21 THEN 'Evening'
       ELSE 'Night' END AS time_block,
  CAST(coalesce(arrest_made = 'Arrest Made', false) AS INTEGER) AS arrest_flag,
  CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS severity_ord
FROM parsed
"""


def with_enriched(select_sql: str) -> str:
    """Reference SQL: ``select_sql`` over a CTE ``e`` holding the enriched rows.

    ``select_sql`` may open with its own ``WITH``; its CTEs follow ``e``.
    """
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH e AS ({ENRICHED_INCIDENTS_SQL}),\n{body[5:]}"
    return f"WITH e AS ({ENRICHED_INCIDENTS_SQL})\n{body}"


ENRICH_INCIDENTS_SQL = with_enriched("SELECT * FROM e")
