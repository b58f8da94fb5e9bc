"""Laws of the whole report: one catalog row per summary table, each equal to its own job."""

from __future__ import annotations

import os
import posixpath

from blotter.operators.enrich import enrich
from blotter.plans import report
from blotter.sources.tables import read_incidents
from tests.sqlcheck import same_frames


def test_incident_report_catalog(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    raw = read_incidents(spark, tables_dir)
    run_dir = str(tmp_path / "report")
    catalog = report.incident_report(raw, run_dir).toPandas()
    names = list(report.BUILDERS) + ["city_clusters"]
    assert len(catalog) == 19
    assert sorted(catalog["table_name"]) == sorted(names)
    enriched = enrich(raw)
    for row in catalog.itertuples(index=False):
        back = spark.read.parquet(posixpath.join(run_dir, "tables", row.table_name))
        assert back.count() == row.row_count
        assert len(back.columns) == row.column_count
        if row.table_name in report.BUILDERS:
            want = report.BUILDERS[row.table_name](enriched)
            # Sums of doubles may differ in the last bits with the order of addition.
            assert same_frames(back.select(*want.columns).toPandas(), want.toPandas())
    assert spark.read.parquet(posixpath.join(run_dir, "incidents")).count() == raw.count()
