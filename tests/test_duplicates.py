"""Repeated report ids are counted exactly without moving whole rows."""

from __future__ import annotations

from blotter.operators import quality
from blotter.schema import INCIDENTS


def test_versions_that_differ_in_where_a_value_is_missing(spark):
    # Reports made up for the test.
    def report(crime_id, date, time):
        return (crime_id, date, time, "A", "x", 1.0, 2.0, "Theft", 1, 0, "No Arrest", "Low")

    rows = [report("CR-1", "7", None), report("CR-1", None, "7"), report("CR-1", None, "7"), report("CR-2", "7", "7"),
            report(None, "7", "7"), report(None, "7", "7")]
    found = quality.duplicate_incidents(spark.createDataFrame(rows, INCIDENTS))
    assert [tuple(row) for row in found.collect()] == [("CR-1", 3, 2)]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
                if "hashpartitioning" in line]
    assert shuffles and not any("location" in line for line in shuffles)
