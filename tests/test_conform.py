"""Conformed incidents: spelling, choice between matches, and the values left for review."""

from __future__ import annotations
from blotter.operators.quality import unknown_city_check
from blotter.schema import INCIDENTS
from blotter.session import materialize


def incident(crime_id, city, crime_type, severity="Low", arrest="No Arrest"):
    """A raw row made up for the test."""
    return crime_id, "2025-01-02", "10:05", city, "x", 1.0, 2.0, crime_type, 1, 0, arrest, severity


def test_city_names_fold_fully(spark):
    raw = spark.createDataFrame([(city,) for city in (" STRASSE", "straße ", "ırma", "N/A")], "city string")
    directory = spark.createDataFrame([("Straße",), ("Irma",)], "city string")
    found = {row.city: row.near_match for row in unknown_city_check(raw, directory).collect()}
    assert found == {" STRASSE": "Straße", "straße ": "Straße", "ırma": None}
