"""Time from incident to arrest, with reports that are still open counted as long as they were watched.

The product-limit (Kaplan-Meier) estimate: on every day with arrests, the share of
the reports still at risk that end that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def time_to_arrest(feed: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per crime type and day with an arrest: reports at risk, arrests and the share arrested so far.

    Only reports that the feed saw first are counted, because the incident table
    doesn't tell when an arrest was made.  Redelivered messages change nothing: every
    figure of a report is a minimum over its messages.
    """
    reports = (feed.groupBy("crime_id").agg(
        F.min(F.struct("received_at", "feed_id", "crime_type", "event_time")).alias("first"),
        F.min(F.when(F.col("arrest_made") == "Arrest Made", F.col("received_at"))).alias("arrested_at"))
        .join(incidents.select("crime_id").where("crime_id IS NOT NULL"), "crime_id", "left_anti"))
    watched_until = feed.agg(F.max("received_at").alias("until"))
    waited = (F.unix_micros(F.coalesce("arrested_at", "until")) - F.unix_micros("first.event_time"))
    days = (reports.crossJoin(F.broadcast(watched_until))
            .groupBy(F.col("first.crime_type").alias("crime_type"),
                     F.greatest(F.floor(waited / DAY_MICROS), F.lit(0)).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count("arrested_at").alias("arrests")))
    # From here on there is one row per crime type and day.
    by_day = Window.partitionBy("crime_type").orderBy("day")
    at_risk = F.sum("ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("arrests") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumn("at_risk", at_risk).where("arrests > 0")
            .select("crime_type", "day", "at_risk", "arrests", (1 - left).alias("arrested_share")))


TIME_TO_ARREST_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM incident_feed),
r AS (SELECT arg_min(crime_type, (received_at, feed_id)) AS crime_type, arg_min(event_time, (received_at, feed_id)) AS event_time,
             min(received_at) FILTER (WHERE arrest_made = 'Arrest Made') AS arrested_at
      FROM f WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.crime_id = f.crime_id) GROUP BY crime_id),
d AS (SELECT crime_type, arrested_at IS NOT NULL AS arrested, greatest(0, floor((epoch_us(coalesce(arrested_at,
             (SELECT max(received_at) FROM f))) - epoch_us(event_time)) / 86400000000)) AS day FROM r),
n AS (SELECT a.crime_type, a.day, (SELECT count(*) FROM d WHERE d.crime_type = a.crime_type AND d.day >= a.day) AS at_risk,
             count(*) AS arrests FROM d a WHERE arrested GROUP BY a.crime_type, a.day)
SELECT crime_type, CAST(day AS INTEGER) AS day, at_risk, arrests,
       1 - product(1 - arrests / at_risk) OVER (PARTITION BY crime_type ORDER BY day) AS arrested_share
FROM n"""
