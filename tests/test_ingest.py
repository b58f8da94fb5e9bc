"""Ingest stores every raw row once: accepted ones enriched, the others as they came."""

from __future__ import annotations

import os

import pytest

from blotter.operators.enrich import enrich
from blotter.operators.quality import QUARANTINE_INCIDENTS_SQL
from blotter.plans.ingest import ingest
from blotter.sources.tables import read_incidents
from tests.sqlcheck import assert_same_rows, same_frames


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_keeps_every_row(spark, data_root, tmp_path, folder):
    tables_dir = os.path.join(data_root, folder)
    raw = read_incidents(spark, tables_dir)
    path = str(tmp_path / "incidents")
    for _ in range(2):
        stored = ingest(raw, path)
    enriched = enrich(raw)
    accepted = enriched.where("crime_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL").drop("date_str")
    assert stored.accepted.schema.simpleString() == accepted.schema.simpleString()
    assert same_frames(stored.accepted.toPandas(), accepted.toPandas())
    assert same_frames(stored.enriched.toPandas(), enriched.toPandas())
    assert_same_rows(stored.quarantine, tables_dir, QUARANTINE_INCIDENTS_SQL)
    outcomes = spark.read.parquet(path).select("outcome", "year").distinct().collect()
    assert {row.outcome for row in outcomes} == {"accepted", "rejected"}
    assert all(row.year for row in outcomes if row.outcome == "accepted")
