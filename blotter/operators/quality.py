"""Data-quality reports over the raw incident table.

The column profile unpivots the twelve columns into (column, value) pairs
and aggregates twice (per value, then per column), so each distinct count
is exact and every aggregation combines map-side; a column where one value
dominates (``number_of_crimes`` is nearly always 1) collapses in the
partial aggregate instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.domains import SEVERITY_LEVELS
from blotter.functions.text import NULL_TOKENS, is_missing, null_token_to_null, with_folded
from blotter.operators.enrich import TEXT_COLUMNS
from blotter.operators.lookups import sized_broadcast
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import materialize, small_tasks

ARREST_OUTCOMES = ["Arrest Made", "No Arrest"]
REJECT_REASONS = ["missing_crime_id", "bad_date", "bad_time"]


def duplicate_incidents(raw: DataFrame) -> DataFrame:
    """Report ids on two or more rows: copies and distinct versions (nulls equal)."""
    # Equal rows are counted first, so an id that many rows share doesn't make a large task.  They
    # meet by their digests, so that whole rows stay where they are, and before they are counted.
    values = [F.col(name).isNull() for name in INCIDENT_COLUMNS] + [F.col(name) for name in INCIDENT_COLUMNS]
    digests = [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (0, 1)]
    per_version = (raw.where(F.col("crime_id").isNotNull()).select("crime_id", *digests)
                   .repartition("crime_id", "digest_0", "digest_1")
                   .groupBy("crime_id", "digest_0", "digest_1").agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("crime_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


DUPLICATE_INCIDENTS_SQL = f"""
SELECT crime_id, sum(n) AS copies, count(*) AS versions
FROM (SELECT {', '.join(INCIDENT_COLUMNS)}, count(*) AS n FROM incidents
      WHERE crime_id IS NOT NULL GROUP BY ALL)
GROUP BY crime_id HAVING sum(n) >= 2"""


def _invalid_rule(name: str, value):
    if name == "date_str":
        return calendar.parse_date(value).isNull()
    if name == "time_str":
        return calendar.parse_hour(value).isNull()
    if name == "severity":
        return ~value.isin(SEVERITY_LEVELS)
    if name == "arrest_made":
        return ~value.isin(ARREST_OUTCOMES)
    return F.lit(False)


def incident_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, missing values, distinct non-missing values, invalid values.

    Runs when called, since nearly every crime_id is a value of its own and needs small tasks.
    """
    cells = []
    for i, name in enumerate(INCIDENT_COLUMNS):
        c = F.col(name)
        missing = is_missing(c) if name in TEXT_COLUMNS else c.isNull()
        cells.append(F.struct(
            F.lit(i).alias("pos"), F.lit(name).alias("column_name"),
            c.cast("string").alias("value"), missing.alias("missing"),
            F.coalesce(~missing & _invalid_rule(name, c), F.lit(False)).alias("invalid")))
    long = raw.select(F.inline(F.array(*cells)))
    per_value = long.groupBy("pos", "column_name", "value", "missing", "invalid").agg(
        F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("pos", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
        F.sum(F.when(F.col("invalid"), F.col("n")).otherwise(0)).alias("invalid"))
    with small_tasks(raw.sparkSession):
        return materialize(per_column.coalesce(1), "column-profile").orderBy("pos").drop("pos")


def _sql_missing(c: str) -> str:
    if c in TEXT_COLUMNS:
        toks = ", ".join("'" + t + "'" for t in NULL_TOKENS)
        return f"({c} IS NULL OR {c} IN ({toks}))"
    return f"({c} IS NULL)"


def _sql_invalid(c: str) -> str:
    rules = {
        "date_str": "NOT (regexp_full_match(date_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_str, '%Y-%m-%d') IS NOT NULL"
                    " OR regexp_full_match(date_str, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_str, '%m/%d/%Y') IS NOT NULL)",
        "time_str": "NOT coalesce(regexp_full_match(time_str, '[0-9]{1,2}:[0-9]{1,2}')"
                    " AND TRY_CAST(split_part(time_str, ':', 1) AS INTEGER) <= 23"
                    " AND TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) <= 59, false)",
        "severity": "severity NOT IN ('Low', 'Medium', 'High')",
        "arrest_made": "arrest_made NOT IN ('Arrest Made', 'No Arrest')",
    }
    return rules.get(c, "false")


INCIDENT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_sql_missing(c)}) AS missing, "
    f"count(DISTINCT CASE WHEN NOT {_sql_missing(c)} THEN CAST({c} AS VARCHAR) END) AS distinct_values, "
    f"count(*) FILTER (WHERE NOT {_sql_missing(c)} AND {_sql_invalid(c)}) AS invalid FROM incidents"
    for c in INCIDENT_COLUMNS)


def unknown_city_check(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """City values that match no directory city exactly, with rows and a near match."""
    cities = (raw.select(null_token_to_null("city").alias("city")).where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("incidents")))
    names = sized_broadcast(directory.select("city"))
    unknown = cities.join(names, "city", "left_anti")
    folded = with_folded(directory.select(F.col("city").alias("near_match")), "near_match", "_key")
    near = (with_folded(unknown, "city", "_key")
            .join(sized_broadcast(folded), "_key", "left")
            .groupBy("city", "incidents").agg(F.min("near_match").alias("near_match")))
    return near


UNKNOWN_CITY_CHECK_SQL = f"""
WITH c AS (SELECT city, count(*) AS incidents FROM incidents
           WHERE city IS NOT NULL AND city NOT IN ({', '.join("'" + t + "'" for t in NULL_TOKENS)})
           GROUP BY city)
SELECT c.city, c.incidents,
       (SELECT min(d.city) FROM city_directory d
        WHERE lower(upper(trim(d.city))) = lower(upper(trim(c.city)))) AS near_match
FROM c WHERE c.city NOT IN (SELECT city FROM city_directory)"""


def failed_checks(crime_id: Column, date: Column, hour: Column) -> Column:
    """Array of the checks that a row with these parsed fields fails, in the order of ``REJECT_REASONS``."""
    return F.array_compact(F.array(*[
        F.when(field.isNull(), F.lit(reason)) for field, reason in zip((crime_id, date, hour), REJECT_REASONS)]))


def quarantine_incidents(raw: DataFrame) -> DataFrame:
    """Raw rows (as stored) that fail validation, with the reasons."""
    reasons = failed_checks(null_token_to_null("crime_id"), calendar.parse_date(null_token_to_null("date_str")),
                            calendar.parse_hour(null_token_to_null("time_str")))
    return (raw.select(*INCIDENT_COLUMNS, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


QUARANTINE_INCIDENTS_SQL = f"""
WITH r AS (SELECT *, {_sql_missing("crime_id")} AS no_id,
                  coalesce({_sql_invalid("date_str")}, true) AS no_date,
                  coalesce({_sql_invalid("time_str")}, true) AS no_hour
           FROM incidents)
SELECT {', '.join(INCIDENT_COLUMNS)},
       list_filter([CASE WHEN no_id THEN 'missing_crime_id' END, CASE WHEN no_date THEN 'bad_date' END,
                    CASE WHEN no_hour THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
FROM r WHERE no_id OR no_date OR no_hour"""


__all__ = ["duplicate_incidents", "incident_column_profile", "unknown_city_check",
           "quarantine_incidents", "failed_checks", "REJECT_REASONS"]
