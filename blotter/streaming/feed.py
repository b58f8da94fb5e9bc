"""Streaming jobs over the incident feed.

The feed is read with ``readStream`` and a declared schema from its landing
folder (or file).  Every job keeps a checkpoint in the shared checkpoint
folder, so a stopped job resumes where it left off: file sources and file
sinks are exactly-once through their logs, and ``foreachBatch`` writes go to a folder
named by the batch's number, so a replayed batch changes nothing.
Jobs run with ``trigger(availableNow=True)``: they process what has landed
and stop, which suits scheduled runs; the same plans run continuously with
a processing-time trigger.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from blotter import schema
from blotter.functions.text import text_or_empty
from blotter.operators.upsert import (BASE_BATCH, base_versions, feed_versions, first_per_crime_id, read_versions,
                                      upsert_view, write_versions)
from blotter.session import materialize, output_dir, stream_checkpoint

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A message arriving more than this many days after its event is late.
LATE_AFTER_DAYS = 7
# A message may arrive this many days after one that was received later.
ARRIVAL_DISORDER_DAYS = 2
# Parts in which a day's reports are held until the day closes; more make each part's state smaller.
STATE_BUCKETS = 16

# Of a report's versions the one received last counts.
VERSION_ORDER = ["received_at", "feed_id"]
# The running totals are kept for each of these; there are as many whatever the number of reports.
GROUP = ["city", "crime_type", "year"]
GROUP_SCHEMA = ("city string, crime_type string, year int, incidents long, arrests long, "
                "latest struct<event_time: timestamp, crime_id: string, location: string>")


def run_key(source: str) -> str:
    """Short stable name for a source path, so each source keeps its own state."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return fs.exists(hpath)


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream from its landing folder; a single file streams from its folder."""
    reader = spark.readStream.schema(schema.INCIDENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hpath, fs = _fs_path(spark, source)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(source)


def _use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state (every feed_id seen) lives in RocksDB, not the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    key = run_key(source)
    return output_dir(spark, "streams", f"{job}-{key}"), stream_checkpoint(spark, f"{job}-{key}")


def dedupe_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each feed message exactly once (by feed_id) to a raw feed table.

    No watermark: a message is never dropped for lateness, and the feed_ids
    seen so far are kept in the RocksDB state store.  The Parquet sink's
    commit log makes the appends exactly-once across restarts.
    """
    _use_rocksdb(spark)
    out, ck = _paths(spark, "feed_dedupe", source)
    deduped = feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["feed_id"])
    _finish(deduped.writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", ck)
            .trigger(availableNow=True).start())
    return spark.read.schema(schema.INCIDENT_FEED).parquet(out)


def upsert_feed_stream(spark: SparkSession, base: DataFrame, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages into the incident table so it holds the newest version of each report.

    The table starts from ``base`` when it does not exist yet.  Every micro-batch adds
    its own versions under its number and writes the same again when it is
    replayed after a restart; readers take the newest over all batches.
    """
    out, ck = _paths(spark, "incident_upsert", source)
    if not _exists(spark, posixpath.join(out, f"batch={BASE_BATCH}", "_SUCCESS")):
        write_versions(base_versions(base), out, BASE_BATCH)
    _finish(feed_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(lambda batch, number: write_versions(feed_versions(batch), out, number))
            .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return upsert_view(read_versions(spark, out))


def _late(col_received: str = "received_at", col_event: str = "event_time"):
    return F.col(col_received) > F.col(col_event) + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")


def window_counts(messages: DataFrame, width: str, key: str) -> DataFrame:
    """Batch form: distinct crime_id per event-time window and value of ``key``, late messages excluded."""
    on_time = messages.where(~_late() & F.col(key).isNotNull())
    return (on_time.groupBy(F.window("event_time", width).alias("w"), key)
            .agg(F.count_distinct("crime_id").alias("incidents"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "incidents"))


def count_until_closed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Distinct reports of one day and bucket, counted per window once the day's windows have closed.

    ``key`` is the time in milliseconds at which they close, and the bucket.
    """
    columns = ["window_start", "value", "crime_id"]
    held = pd.DataFrame(dict(zip(columns, state.get if state.exists else ([], [], []))), dtype=object)
    arrived = [batch for batch in batches if len(batch)]
    if state.hasTimedOut:
        state.remove()
        counts = held.groupby(["window_start", "value"], as_index=False).agg(incidents=("crime_id", "size"))
        yield counts.assign(window_start=pd.to_datetime(counts["window_start"].astype("int64"), unit="us"))
        return
    rows = pd.concat([held, *[batch[columns].astype(object) for batch in arrived]]).drop_duplicates()
    state.update(tuple(rows[name].tolist() for name in columns))
    state.setTimeoutTimestamp(int(key[0]))


def window_counts_stream(spark: SparkSession, source: str, job: str, width: str, key: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct incidents per UTC window and value of ``key`` from the feed stream; late messages diverted.

    A message is late when it arrives more than seven days after its event, so the
    windows of a day are final once arrivals have passed its end by seven days.  The stream's
    watermark follows the time of arrival, not that of the event: a message whose
    event lies ahead of its arrival, however far, closes nothing.  Messages may arrive
    out of order by ``ARRIVAL_DISORDER_DAYS``, for which windows stay open longer.

    A day's reports are held in ``STATE_BUCKETS`` parts by report, each of which adds its counts to
    the result when the day closes.  Late messages are appended, deduplicated by feed_id, to
    their own table.  When the input ends, the windows still open, which are those
    after the last day written, are computed from the tail of the feed and added to the
    result, so every window is covered once however often the job runs.  ``job`` names
    the output and checkpoint.
    """
    _use_rocksdb(spark)
    out, ck = _paths(spark, f"{job}_counts", source)
    late_out, late_ck = _paths(spark, f"{job}_late_messages", source)
    stream = feed_stream(spark, source, max_files_per_trigger)
    closes = F.date_trunc("day", "event_time") + F.expr(f"INTERVAL {1 + LATE_AFTER_DAYS} DAYS")
    on_time = (stream.where(~_late() & F.col(key).isNotNull() & F.col("crime_id").isNotNull())
               .withWatermark("received_at", f"{ARRIVAL_DISORDER_DAYS} days")
               .select("received_at", F.unix_millis(closes).alias("closes"),
                       F.pmod(F.xxhash64("crime_id"), F.lit(STATE_BUCKETS)).alias("bucket"),
                       F.unix_micros(F.window("event_time", width)["start"]).alias("window_start"),
                       F.col(key).alias("value"), "crime_id"))
    counted = on_time.groupBy("closes", "bucket").applyInPandasWithState(
        count_until_closed, "window_start timestamp, value string, incidents long",
        "window_start array<long>, value array<string>, crime_id array<string>", "append", "EventTimeTimeout")
    counts_q = (counted.writeStream.format("parquet").outputMode("append")
                .option("path", out).option("checkpointLocation", ck)
                .trigger(availableNow=True).start())
    late_q = (stream.where(_late()).dropDuplicates(["feed_id"]).writeStream.format("parquet")
              .outputMode("append").option("path", late_out).option("checkpointLocation", late_ck)
              .trigger(availableNow=True).start())
    _finish(counts_q)
    _finish(late_q)
    closed = spark.read.schema(counted.schema).parquet(out)
    last_day = closed.agg(F.date_trunc("day", F.max("window_start"))).first()[0]
    tail = spark.read.schema(schema.INCIDENT_FEED).parquet(source)
    if last_day is not None:
        tail = tail.where(F.col("event_time") >= F.lit(last_day + timedelta(days=1)))
    still_open = window_counts(tail, width, key)
    return (closed.groupBy("window_start", F.col("value").alias(key)).agg(F.sum("incidents").alias("incidents"))
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {width}"))
            .select(*still_open.columns).unionByName(still_open))


def daily_type_counts_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct incidents per UTC day and crime type."""
    return window_counts_stream(spark, source, "daily_type", "1 day", "crime_type", max_files_per_trigger)


def hourly_city_counts_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct incidents per UTC clock hour and city."""
    return window_counts_stream(spark, source, "hourly_city", "1 hour", "city", max_files_per_trigger)


def _has_rows_dir(spark: SparkSession, path: str) -> bool:
    return _exists(spark, posixpath.join(path, "_spark_metadata"))


def newest_reports(messages: DataFrame) -> DataFrame:
    """The newest version that ``messages`` have of each report."""
    reports = messages.where("crime_id IS NOT NULL").select(
        "crime_id", "received_at", "feed_id", "event_time",
        F.coalesce((F.col("arrest_made") == "Arrest Made").cast("int"), F.lit(0)).alias("arrests"),
        "city", "crime_type", "location", F.year("event_time").alias("year"))
    return first_per_crime_id(reports, VERSION_ORDER)


def report_changes(messages: DataFrame, number: int, out: str) -> DataFrame:
    """What a micro-batch changes about reports: old versions go (-1) and newer ones come (1).

    The versions that came with earlier batches are in the stored changes; only those
    of the batch's own reports are compared.
    """
    spark = messages.sparkSession
    new = newest_reports(messages)
    fields = [name for name in new.columns if name != "crime_id"]
    log = posixpath.join(out, "changes")
    came = F.struct(F.lit(1).alias("sign"), *fields)
    if not _exists(spark, log):
        # With nothing to compare them with, the reports are written once, as changes.
        return new.select("crime_id", F.lit(1).alias("sign"), *fields)
    new = materialize(new, "newest-reports")
    earlier = (spark.read.schema(f"{_ddl(new)}, sign int, batch long").parquet(log)
               .where((F.col("batch") < number) & (F.col("sign") > 0)).select(new.columns)
               .join(new.select("crime_id"), "crime_id", "left_semi"))
    known = first_per_crime_id(earlier, VERSION_ORDER).select(
        "crime_id", F.struct(F.lit(-1).alias("sign"), *fields).alias("went"))

    def place(version: Column) -> Column:
        return F.struct(version["received_at"], version["feed_id"])

    return (new.select("crime_id", came.alias("came")).join(known, "crime_id", "left")
            .where(F.col("went").isNull() | (place(F.col("came")) > place(F.col("went"))))
            .select("crime_id", F.inline(F.array_compact(F.array("went", "came")))))


def _of_same_group(one: DataFrame, other: DataFrame):
    return reduce(and_, [one[name].eqNullSafe(other[name]) for name in GROUP])


def current_groups(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Totals of every city, type and year as the last batch that changed them left them."""
    path = posixpath.join(out, "groups")
    if not _exists(spark, path):
        return spark.range(0).select(F.lit(None).cast(f"struct<{GROUP_SCHEMA}>").alias("none")).select("none.*")
    rows = spark.read.schema(f"{GROUP_SCHEMA}, batch long").parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    values = F.max_by(F.struct("incidents", "arrests", "latest"), "batch").alias("now")
    return rows.groupBy(*GROUP).agg(values).select(*GROUP, "now.*")


def group_movements(changes: DataFrame, report: Column) -> DataFrame:
    """What changes about each group: its numbers, and the latest report that came and that went.

    Numbers and times are added up without a sort.  Only the reports of those latest
    times are then compared as a whole.
    """
    came, went = F.col("sign") > 0, F.col("sign") < 0
    sums = materialize(changes.groupBy(*GROUP).agg(
        F.sum("sign").alias("more"), F.sum(F.col("sign") * F.col("arrests")).alias("more_arrests"),
        F.max(F.when(came, F.col("event_time"))).alias("came_at"), F.max(F.when(went, F.col("event_time"))).alias("went_at")),
        "moved-groups")
    at = F.col("event_time")
    last = (came & at.eqNullSafe(F.col("came_at"))) | (went & at.eqNullSafe(F.col("went_at")))
    found = (changes.join(F.broadcast(sums), _of_same_group(changes, sums)).where(last)
             .select(*[sums[name] for name in GROUP], "more", "more_arrests", "sign", "event_time", "crime_id", "location"))
    return found.groupBy(*GROUP, "more", "more_arrests").agg(
        F.max(F.when(came, report)).alias("came"), F.max(F.when(went, report)).alias("went"))


def apply_revisions(changes: DataFrame, number: int, out: str) -> None:
    """Bring the totals of those groups up to date that a micro-batch changes.

    Counts are added to and taken from.  A group's latest report is compared with the
    new ones; only if it has gone and none of them follows it, the group's
    stored changes are read again.  A replayed batch starts from the totals before it
    and writes the same.
    """
    spark = changes.sparkSession
    log = posixpath.join(out, "changes")
    changes.write.mode("overwrite").parquet(posixpath.join(log, f"batch={number}"))
    changes = spark.read.schema(changes.schema).parquet(posixpath.join(log, f"batch={number}"))
    report = F.struct("event_time", "crime_id", "location")
    moved = group_movements(changes, report)
    old = current_groups(spark, out, number)
    came, went, latest = F.col("came"), F.col("went"), F.col("latest")
    rank = ["event_time", "crime_id"]
    stays = latest.isNull() | went.isNull() | (went < latest)
    follows = F.struct(*[came[name] for name in rank]) >= F.struct(*[latest[name] for name in rank])
    updated = materialize(
        moved.join(old, _of_same_group(moved, old), "left")
        .select(*[moved[name] for name in GROUP], (F.coalesce("incidents", F.lit(0)) + F.col("more")).alias("incidents"),
                (F.coalesce(old["arrests"], F.lit(0)) + F.col("more_arrests")).alias("arrests"),
                F.when(stays, F.greatest(latest, came)).when(came.isNotNull() & follows, came).alias("latest"))
        .withColumn("lost", F.col("latest").isNull() & (F.col("incidents") > 0)), "changed-groups")
    lost = updated.where("lost").select(GROUP)
    stored = spark.read.schema(f"{_ddl(changes)}, batch long").parquet(log).where(F.col("batch") <= number)
    again = (stored.join(F.broadcast(lost), _of_same_group(stored, lost), "left_semi")
             .groupBy(*GROUP, "event_time", "crime_id", "location").agg(F.sum("sign").alias("there")).where("there > 0")
             .groupBy(*GROUP).agg(F.max(report).alias("found")))
    (updated.join(again, _of_same_group(updated, again), "left")
     .select(*[updated[name] for name in GROUP], "incidents", "arrests", F.coalesce("latest", "found").alias("latest"))
     .coalesce(1).write.mode("overwrite").parquet(posixpath.join(out, "groups", f"batch={number}")))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def report_groups_stream(spark: SparkSession, job: str, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Totals and latest report of every city, type and year, kept current from the feed stream.

    Each report counts in its newest version.  A micro-batch touches only the groups that it changes.
    """
    out, ck = _paths(spark, job, source)
    _finish(feed_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(lambda batch, number: apply_revisions(report_changes(batch, number, out), number, out))
            .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return current_groups(spark, out).where("incidents > 0")


def latest_by_city_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-city totals and most recent report, current after every micro-batch."""
    groups = report_groups_stream(spark, "latest_by_city", source, max_files_per_trigger)
    latest = F.max(F.struct("latest.event_time", "latest.crime_id", "crime_type", "latest.location")).alias("latest")
    return (groups.where("city IS NOT NULL").groupBy("city")
            .agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"), latest)
            .select("city", "incidents", "arrests", *[
                F.col(f"latest.{name}").alias(f"latest_{name}")
                for name in ("crime_id", "event_time", "crime_type", "location")]))


def live_kpis_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The five live KPI rows, current after every micro-batch."""
    groups = report_groups_stream(spark, "live_kpis", source, max_files_per_trigger)
    latest = F.struct("latest.event_time", "latest.crime_id", "crime_type", "city", "latest.location")
    total = groups.agg(F.coalesce(F.sum("incidents"), F.lit(0)).alias("total"), F.count_distinct("city").alias("cities"),
                       F.max(latest).alias("latest"))
    years = (groups.where("year IS NOT NULL").groupBy("year").agg(F.sum("incidents").alias("n"))
             .agg(F.max(F.struct("year", "n")).alias("year")))
    types = (groups.where("crime_type IS NOT NULL").groupBy("crime_type").agg(F.sum("incidents").alias("n"))
             .agg(F.min(F.struct((-F.col("n")).alias("n"), "crime_type")).alias("top")))
    last = F.col("latest")
    found = [
        (F.lit("Total incidents (all years)"), F.col("total")),
        (F.concat(F.lit("Incidents reported in "), F.col("year.year")), F.col("year.n")),
        (F.when(F.col("top").isNotNull(), "Most common crime type"),
         F.concat(F.col("top.crime_type"), F.lit(" ("), -F.col("top.n"), F.lit(")"))),
        (F.lit("Cities covered"), F.col("cities")),
        (F.lit("Most recent incident"), F.when(last.isNotNull(), F.concat(
            text_or_empty(last["crime_type"]), F.lit(" @ "), text_or_empty(last["city"]), F.lit(" ("),
            text_or_empty(last["location"]), F.lit(") on "), F.date_format(last["event_time"], "yyyy-MM-dd HH:mm")))),
    ]
    rows = F.array(*[F.struct(metric.alias("metric"), value.cast("string").alias("value")) for metric, value in found])
    return total.crossJoin(years).crossJoin(types).select(F.inline(rows)).where("metric IS NOT NULL")


FEED_DEDUPE_SQL = "SELECT DISTINCT ON (feed_id) * FROM incident_feed"

DAILY_TYPE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 DAY, event_time AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 DAY, event_time AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       crime_type, count(DISTINCT crime_id) AS incidents
FROM incident_feed
WHERE NOT (received_at > event_time + INTERVAL {LATE_AFTER_DAYS} DAY)
GROUP BY ALL"""

HOURLY_CITY_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       city, count(DISTINCT crime_id) AS incidents
FROM incident_feed
WHERE city IS NOT NULL AND NOT (received_at > event_time + INTERVAL {LATE_AFTER_DAYS} DAY)
GROUP BY ALL"""

_NEWEST_VERSIONS_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY received_at DESC, feed_id DESC) rn
                          FROM incident_feed) WHERE rn = 1)
"""

LATEST_BY_CITY_SQL = _NEWEST_VERSIONS_SQL + """
SELECT city, count(*) AS incidents, count(*) FILTER (WHERE arrest_made = 'Arrest Made') AS arrests,
       arg_max(crime_id, struct_pack(event_time, crime_id)) AS latest_crime_id,
       max(event_time) AT TIME ZONE 'UTC' AS latest_event_time,
       arg_max(crime_type, struct_pack(event_time, crime_id)) AS latest_crime_type,
       arg_max(location, struct_pack(event_time, crime_id)) AS latest_location
FROM v WHERE city IS NOT NULL GROUP BY city"""

LIVE_KPIS_SQL = _NEWEST_VERSIONS_SQL + """,
l AS (SELECT * FROM v ORDER BY event_time DESC, crime_id DESC LIMIT 1),
y AS (SELECT year(event_time AT TIME ZONE 'UTC') AS yr, count(*) AS n FROM v GROUP BY 1 ORDER BY 1 DESC LIMIT 1),
t AS (SELECT crime_type, count(*) AS n FROM v GROUP BY 1 ORDER BY n DESC, crime_type LIMIT 1)
SELECT 'Total incidents (all years)' AS metric, CAST((SELECT count(*) FROM v) AS VARCHAR) AS value
UNION ALL SELECT 'Incidents reported in ' || yr, CAST(n AS VARCHAR) FROM y
UNION ALL SELECT 'Most common crime type', crime_type || ' (' || n || ')' FROM t
UNION ALL SELECT 'Cities covered', CAST((SELECT count(DISTINCT city) FROM v) AS VARCHAR)
UNION ALL SELECT 'Most recent incident', coalesce(crime_type, '') || ' @ ' || coalesce(city, '') || ' ('
  || coalesce(location, '') || ') on ' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') FROM l"""
