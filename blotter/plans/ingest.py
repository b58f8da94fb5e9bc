"""Validated ingest of raw incidents into one stored table of accepted and rejected rows.

Every raw row is parsed once and written once.  The table is partitioned by outcome
and year: later jobs that filter on years prune partitions, and the rejected rows,
kept as stored with the reasons, are the quarantine.  A rerun replaces the whole table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.enrich import ENRICHED_COLUMNS, enrich
from blotter.operators.quality import failed_checks
from blotter.schema import INCIDENT_COLUMNS

# A task keeps this many partitions' files open at once.  Without, it sorts all its rows by partition first.
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16


class Ingested(NamedTuple):
    """Views of the stored table."""
    enriched: DataFrame
    accepted: DataFrame
    quarantine: DataFrame


def ingest(raw: DataFrame, path: str) -> Ingested:
    """Write the rows of ``raw``, enriched and marked by outcome, to ``path``.

    A row is accepted if it has a crime_id, a date and an hour.
    """
    reasons = failed_checks(F.col("crime_id"), F.col("date"), F.col("hour"))
    rejected = F.size("reasons") > 0
    rows = enrich(raw, F.struct(*INCIDENT_COLUMNS).alias("as_stored")).withColumn("reasons", reasons).withColumns({
        "as_stored": F.when(rejected, F.col("as_stored")),
        "outcome": F.when(rejected, "rejected").otherwise("accepted")})
    settings = raw.sparkSession.conf
    before = settings.get(OPEN_FILES_KEY)
    settings.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("outcome", "year").parquet(path))
    finally:
        settings.set(OPEN_FILES_KEY, before)
    stored = raw.sparkSession.read.schema(rows.schema).parquet(path)
    accepted = stored.where("outcome = 'accepted'")
    return Ingested(stored.select(*ENRICHED_COLUMNS),
                    accepted.select(*[name for name in ENRICHED_COLUMNS if name != "date_str"]),
                    stored.where("outcome = 'rejected'").select("as_stored.*", "reasons"))
