"""The raw CSV export reads back to the same enriched rows as the Parquet table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.enrich import enrich
from blotter.schema import CSV_HEADER_NAMES
from blotter.sources.tables import read_incidents, read_incidents_csv


def test_csv_export_round_trip(spark, data_root, tmp_path):
    raw = read_incidents(spark, os.path.join(data_root, "odd"))
    export = str(tmp_path / "export")
    labels = {name: label for label, name in CSV_HEADER_NAMES.items()}
    (raw.select([F.col(c).alias(labels[c]) for c in raw.columns])
     .write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(export))
    back = read_incidents_csv(spark, export)
    assert back.columns == raw.columns
    # Missing values are written as empty fields; both sides agree once null tokens are resolved.
    want, got = enrich(raw), enrich(back)
    assert want.exceptAll(got).count() == 0
    assert got.exceptAll(want).count() == 0


def test_csv_export_with_quotes_breaks_and_other_column_order(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('City,Crime ID,Location,Date,Time,Latitude,Longitude,Crime Type,Number of Crimes,'
                    'Number of Arrests,Arrest Made,Severity\n'
                    'Austin,CR-1,"Bar ""Blue"", Main St",2025-01-02,04:16,30.1,-97.7,Theft,1,0,No Arrest,Low\n'
                    '"Tulsa","CR-2","Gate 3,\nNorth Yard",N/A,4:6,oops,,Fraud,1,2,Arrest Made,Medium\n')
    one, two = sorted(read_incidents_csv(spark, str(path)).collect())
    assert (one.crime_id, one.city, one.location, one.latitude) == ("CR-1", "Austin", 'Bar "Blue", Main St', 30.1)
    assert (two.crime_id, two.location, two.date_str, two.latitude) == ("CR-2", "Gate 3,\nNorth Yard", "N/A", None)
    assert (two.number_of_arrests, two.severity) == (2, "Medium")


def test_csv_files_of_one_folder_keep_their_own_column_order(spark, tmp_path):
    labels = list(CSV_HEADER_NAMES)
    values = ["CR-1", "2025-01-02", "04:16", "Austin", "Main St", "30.1", "-97.7", "Theft", "1", "0", "No Arrest", "Low"]
    folder = tmp_path / "some exports"
    folder.mkdir()
    by_label = dict(zip(labels, values))
    for name, order in (("a", labels), ("b", labels[::-1]), ("c 1", labels[::-1]), ("d", ["Note", *labels[3:], *labels[:3]])):
        rows = [order, [by_label.get(label, "x") for label in order]]
        (folder / f"{name}.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    found = read_incidents_csv(spark, str(folder)).collect()
    assert len(found) == 4 and len(set(found)) == 1
    assert (found[0].crime_id, found[0].latitude, found[0].severity) == ("CR-1", 30.1, "Low")
    (folder / "e.csv").write_text("Crime ID,Date\nCR-1,2025-01-02\n")
    with pytest.raises(ValueError, match="Severity"):
        read_incidents_csv(spark, str(folder))


def test_csv_export_without_a_needed_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Crime ID,Date\nCR-1,2025-01-02\n")
    with pytest.raises(ValueError, match="Severity"):
        read_incidents_csv(spark, str(tmp_path / "export.csv"))
