"""Readers for the incident tables, always with a declared schema."""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema
from blotter.functions.text import null_token_to_null
from blotter.operators.enrich import enrich
from blotter.session import small_tasks
from blotter.sources.sinks import CSV_OPTIONS, write_table


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet scan of one input table with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(tables_dir, name))


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_feed")


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files of a folder in groups of equal header lines.

    Spark takes the columns of all files that it reads together from one of them.
    """
    file = F.col("_metadata.file_path").alias("file")
    files = {row["file"] for row in spark.read.format("binaryFile").load(path).select(file).collect()}
    if len(files) < 2:
        return [[path]]
    is_header = reduce(and_, [F.col("value").contains(label) for label in schema.CSV_HEADER_NAMES])
    first = (spark.read.text(path).select("value", file, F.monotonically_increasing_id().alias("place"))
             .where(is_header).groupBy("file").agg(F.min_by("value", "place").alias("header")))
    groups = [row["files"] for row in first.groupBy("header").agg(F.collect_set("file").alias("files")).collect()]
    groups += [[name] for name in sorted(files.difference(*groups))]
    return [[unquote(name) for name in group] for group in groups]


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export with report headers ("Crime ID", "Date", ...), canonical names out.

    ``path`` is a file or a folder.  Columns are found by each file's own header, in any
    order.  Quoted fields may hold commas, line breaks and doubled quotes.  Text is kept
    as typed, so that the null tokens are resolved by the enrich step; a number that
    can't be read becomes null, NaN included.  A missing column is an error.
    """
    return reduce(DataFrame.unionByName, [_read_equal_files(spark, files) for files in files_by_header(spark, path)])


def _read_equal_files(spark: SparkSession, files: list[str]) -> DataFrame:
    raw = spark.read.options(**CSV_OPTIONS).csv(files)
    missing = [label for label in schema.CSV_HEADER_NAMES if label not in raw.columns]
    if missing:
        raise ValueError(f"columns missing in {files[0]}: {', '.join(missing)}")

    def typed(label: str, name: str) -> Column:
        text, kind = F.col(f"`{label}`"), schema.INCIDENTS[name].dataType
        return text if kind == T.StringType() else null_token_to_null(text).try_cast(kind)

    return raw.select([typed(label, name).alias(name) for label, name in schema.CSV_HEADER_NAMES.items()])


def load_incident_csv(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Enrich the rows of a CSV export and write them to ``out_path`` as CSV; returns what was written."""
    with small_tasks(spark):
        return write_table(enrich(read_incidents_csv(spark, path)), out_path, fmt="csv")
