"""Segmentation of incidents of which a filter has left none, or only equal ones."""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.schema import TABLES

REPORT = ("CR-1", "2025-01-02", "04:16", "Austin", "x", 1.0, 2.0, "Theft", 1, 0, "No Arrest", "Low")


@pytest.mark.parametrize("reports", [[], [REPORT] * 3])
def test_segment_jobs_without_different_incidents(spark, tmp_path, reports):
    for name, schema in TABLES.items():
        spark.createDataFrame(reports if name == "incidents" else [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.kmeans_sweep, jobs.batched_kmeans_sweep):
        assert (job(spark, str(tmp_path)).count() > 0) is bool(reports)
    assert jobs.incident_cluster_assignments(spark, str(tmp_path)).count() == len(reports)
    for job in (jobs.cluster_profiles, jobs.cluster_fingerprints, jobs.pca_centroids):
        assert (job(spark, str(tmp_path)).count() > 0) is bool(reports)
