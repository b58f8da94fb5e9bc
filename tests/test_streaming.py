"""Feed streams survive stops and restarts: each message lands once, however often a job reruns."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from blotter.schema import INCIDENT_FEED
from blotter.session import materialize
from blotter.streaming import feed


def test_dedupe_stream_across_restarts(spark, data_root, tmp_path):
    messages = spark.read.schema(INCIDENT_FEED).parquet(os.path.join(data_root, "odd", "incident_feed.parquet"))
    cut = messages.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    messages.where(F.col("received_at") <= cut).write.parquet(os.path.join(landing, "part=1"))
    first = feed.dedupe_feed_stream(spark, landing).count()
    messages.where(F.col("received_at") > cut).write.parquet(os.path.join(landing, "part=2"))
    second = feed.dedupe_feed_stream(spark, landing)
    again = feed.dedupe_feed_stream(spark, landing)
    distinct_ids = messages.select("feed_id").distinct().count()
    assert first <= second.count() == again.count() == distinct_ids
    assert second.select("feed_id").distinct().count() == distinct_ids


@pytest.mark.parametrize("width, key, job", [("1 day", "crime_type", feed.daily_type_counts_stream),
                                             ("1 hour", "city", feed.hourly_city_counts_stream)])
def test_window_counts_are_the_same_on_every_run(spark, data_root, tmp_path, width, key, job):
    messages = spark.read.schema(INCIDENT_FEED).parquet(os.path.join(data_root, "sf0.001", "incident_feed.parquet"))
    cut = messages.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = str(tmp_path / "landing")

    def check():
        expected = feed.window_counts(spark.read.schema(INCIDENT_FEED).parquet(landing), width, key)
        counted = job(spark, landing)
        assert counted.count() == expected.count()
        assert counted.select(expected.columns).exceptAll(expected).count() == 0

    messages.where(F.col("received_at") <= cut).write.parquet(os.path.join(landing, "part=1"))
    for _ in range(3):
        check()
    messages.where(F.col("received_at") > cut).write.parquet(os.path.join(landing, "part=2"))
    for _ in range(2):
        check()


def message(feed_id, crime_id, event, received, crime_type="Theft", city="A"):
    """A feed message made up for the test."""
    return (feed_id, crime_id, event, received, city, "x", 1.0, 2.0, crime_type, "Low", "No Arrest", 0)


@pytest.mark.parametrize("job", [feed.daily_type_counts_stream, feed.hourly_city_counts_stream])
def test_event_clocks_ahead_close_no_window(spark, tmp_path, job):
    start = datetime(2025, 3, 1, 12)
    files = [[(0, 40), (0, 0)], [(1, 1), (1, 20)], [(2, 2)], [(30, 24), (5, 1)], [(60, 60)], [(61, 61)]]
    landing, sent = str(tmp_path / "landing"), []
    for number, file in enumerate(files):
        own = [message(10 * number + i, f"CR-{number}{i}", start + timedelta(days=event), start + timedelta(days=received))
               for i, (received, event) in enumerate(file)]
        own.append(own[0])
        sent += own
        spark.createDataFrame(own, INCIDENT_FEED).coalesce(1).write.mode("append").parquet(landing)
        found = job(spark, landing, max_files_per_trigger=1)
        assert found.agg(F.sum("incidents")).first()[0] == len({row[1] for row in sent})
    # Days 60 and 61 are still open; the others closed once arrivals had passed them by 7 days.
    name = "daily_type_counts" if job is feed.daily_type_counts_stream else "hourly_city_counts"
    written = spark.read.parquet(feed._paths(spark, name, landing)[0])
    assert written.agg(F.sum("incidents")).first()[0] == 7


def test_running_totals_follow_revisions(spark, tmp_path):
    def at(day, hour=0):
        return datetime(2025, 3, day, hour)

    files = [
        [message(1, "CR-1", at(1), at(1)), message(2, "CR-2", at(2), at(2)), message(3, "CR-3", at(3), at(3))],
        [message(4, "CR-3", at(3), at(4), city="B"), message(5, "CR-1", at(1), at(1, 1), crime_type="Fraud")],
        [message(4, "CR-3", at(3), at(4), city="B"), message(6, "CR-3", at(3), at(3, 5), city="C")],
        [message(7, "CR-3", at(3), at(6), city=None), message(8, "CR-4", at(2), at(7), crime_type="Fraud")],
    ]
    landing = str(tmp_path / "landing")
    expected = [{"A": (3, "CR-3")}, {"A": (2, "CR-2"), "B": (1, "CR-3")}, {"A": (2, "CR-2"), "B": (1, "CR-3")},
                {"A": (3, "CR-4")}]
    for file, totals in zip(files, expected):
        spark.createDataFrame(file, INCIDENT_FEED).coalesce(1).write.mode("append").parquet(landing)
        found = feed.latest_by_city_stream(spark, landing).collect()
        assert {row.city: (row.incidents, row.latest_crime_id) for row in found} == totals
    kpis = dict(map(tuple, feed.live_kpis_stream(spark, landing, max_files_per_trigger=1).collect()))
    assert kpis == {"Total incidents (all years)": "4", "Incidents reported in 2025": "4", "Cities covered": "1",
                    "Most common crime type": "Fraud (2)", "Most recent incident": "Theft @  (x) on 2025-03-03 00:00"}


def test_changes_of_a_batch_name_the_versions_they_replace(spark, tmp_path):
    day = datetime(2025, 3, 1)
    out = str(tmp_path)
    batches = [[message(1, "CR-1", day, day), message(2, "CR-1", day, day + timedelta(days=3), city="B")],
               [message(3, "CR-1", day, day + timedelta(days=1), city="C"), message(4, "CR-2", day, day)],
               [message(5, "CR-1", day, day + timedelta(days=4), city="D")]]
    expected = [{("CR-1", 1, "B")}, {("CR-2", 1, "A")}, {("CR-1", -1, "B"), ("CR-1", 1, "D")}]
    for number, (batch, changed) in enumerate(zip(batches, expected)):
        changes = feed.report_changes(spark.createDataFrame(batch, INCIDENT_FEED), number, out)
        assert {(row.crime_id, row.sign, row.city) for row in changes.collect()} == changed
        feed.apply_revisions(changes, number, out)


def test_first_reports_are_written_once(spark, tmp_path, monkeypatch):
    day, tables = datetime(2025, 3, 1), []
    monkeypatch.setattr(feed, "materialize", lambda rows, name: tables.append(name) or materialize(rows, name))
    batches = [[message(1, "CR-1", day, day)], [message(2, "CR-1", day, day + timedelta(days=1), city="B")]]
    for number, (batch, again) in enumerate(zip(batches, [0, 1])):
        changes = feed.report_changes(spark.createDataFrame(batch, INCIDENT_FEED), number, str(tmp_path))
        feed.apply_revisions(changes, number, str(tmp_path))
        assert tables.count("newest-reports") == again
    assert [row.city for row in feed.current_groups(spark, str(tmp_path)).where("incidents > 0").collect()] == ["B"]


def test_live_kpis_need_no_call_or_state_per_report(spark, tmp_path):
    day = datetime(2025, 3, 1)
    landing = str(tmp_path / "landing")
    spark.createDataFrame([message(1, "CR-1", day, day)], INCIDENT_FEED).write.parquet(landing)
    assert dict(map(tuple, feed.live_kpis_stream(spark, landing).collect()))["Total incidents (all years)"] == "1"
    checkpoint = feed._paths(spark, "live_kpis", landing)[1]
    assert os.path.isdir(os.path.join(checkpoint, "commits")) and not os.path.exists(os.path.join(checkpoint, "state"))


def test_a_replayed_batch_changes_no_total(spark, tmp_path):
    out = str(tmp_path)
    changes = spark.createDataFrame(
        [("CR-1", 1, datetime(2025, 3, 1), 1, "A", "Theft", "x", 2025)],
        "crime_id string, sign int, event_time timestamp, arrests int, city string, crime_type string, location string, year int")
    for number in (0, 1, 1):
        feed.apply_revisions(changes.withColumn("crime_id", F.lit(f"CR-{number}")), number, out)
    assert [(row.incidents, row.arrests) for row in feed.current_groups(spark, out).collect()] == [(2, 2)]


def version(crime_id, feed_id, city):
    """A store row made up for the test; without a feed_id it is a base row."""
    received = None if feed_id is None else datetime(2025, 1, feed_id)
    return (crime_id, *[None] * 2, city, *[None] * 8, "base" if feed_id is None else "feed", received, feed_id, None)
