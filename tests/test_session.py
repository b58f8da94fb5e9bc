"""Settings and intermediate tables: what a job changes or leaves is its own."""

from __future__ import annotations

import os

from blotter import session
from blotter.operators import quality
from blotter.schema import INCIDENTS


def test_only_own_intermediates_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_written", [])
    table = session.materialize(spark.range(3), "numbers")
    (path,) = session._written
    other = f"{path}-of-someone-else"
    table.write.parquet(other)
    session.remove_intermediates(spark)
    assert not os.path.exists(path) and os.path.exists(other)


def test_distinct_values_are_counted_in_small_tasks(spark, monkeypatch):
    key, used = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    monkeypatch.setattr(quality, "materialize", lambda rows, name: used.append(spark.conf.get(key)) or rows)
    quality.incident_column_profile(spark.createDataFrame([], INCIDENTS))
    assert used == [session.SMALL_TASKS[key]] and spark.conf.get(key) == before
