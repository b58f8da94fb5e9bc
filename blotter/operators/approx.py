"""Approximate aggregates: sketch-based, mergeable per task, bounded memory per group.

``percentile_approx`` keeps a quantile summary per group whose rank error
is at most n / accuracy; ``approx_count_distinct`` keeps a HyperLogLog++
register set per group.  Both are partial aggregates, so a city holding a
large share of the rows is summarised in every task before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import null_token_to_null

QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per feed_id (redelivered copies are identical rows)."""
    return feed.dropDuplicates(["feed_id"])


def feed_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Per city: distinct messages and approximate p50 / p90 / p99 delivery delay (seconds)."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    msgs = dedupe_feed(feed).where(F.col("city").isNotNull()).select("city", delay.alias("delay"))
    q = F.percentile_approx("delay", QUANTILES, QUANTILE_ACCURACY)
    return msgs.groupBy("city").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "city", "messages", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p90_delay_s"),
        F.col("_q")[2].alias("p99_delay_s"))


def approx_distinct_locations(raw: DataFrame) -> DataFrame:
    """Per city: rows and an HLL++ estimate of distinct locations."""
    clean = raw.select(null_token_to_null("city").alias("city"),
                       null_token_to_null("location").alias("location"))
    return clean.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.approx_count_distinct("location", DISTINCT_RSD).alias("approx_locations"))
