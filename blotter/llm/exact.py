"""Exact text deduplication against a persistent digest index.

The index is a table with one row per distinct text ever seen, bucketed and
sorted on disk by the text's SHA-256.  A new batch is first reduced to one row
per digest (so a text copied a billion times is one row from then on), compared
with the index by a sort-merge join that moves no index row, and its unseen
digests are appended.  Only the small decision table meets the batch's rows
again, in a join whose hot digests Spark can split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents
from blotter.session import materialize, output_dir

#: White space that counts as equal: space and the control characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

DEFAULT_BUCKETS = 64


def normalised_text(text: Column) -> Column:
    """Text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


class DigestIndex:
    """Table of (digest, keep_id): the id of the row that first brought each text.

    ``path`` is a folder on storage that all executors share.  Opening the same
    path again, in this session or a later one, continues the same index; the
    number of buckets has to stay what it was.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        escaped = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{escaped}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and itself, and append its new texts.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
        stays for this text), ``group_size`` (rows of this batch with the text),
        ``kept`` and ``text_sha256``.  Within a batch the smallest id stays; a
        text already in the index keeps its earlier id, so its group is dropped
        but for that very id: a batch that is added again, because its result was
        lost, gets the same answer.  Null and empty texts are equal.  Repeated rows of one id are
        all marked kept if that id stays; rows without an id take part in their
        group but are kept only if no row of the group has an id.
        """
        batch = materialize(docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.unhex(F.sha2(normalised_text(F.col(text_col)), 256)).alias("digest")),
            "text-digests")
        groups = batch.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                             F.count(F.lit(1)).alias("group_size"))
        known = self.entries()
        seen = (groups.join(known.hint("merge"), "digest")
                .select("digest", "keep_id", "group_size", F.lit(False).alias("new")))
        unseen = (groups.join(known.hint("merge"), "digest", "left_anti")
                  .select("digest", F.col("first_id").alias("keep_id"), "group_size",
                          F.lit(True).alias("new")))
        decisions = materialize(seen.unionByName(unseen), "digest-decisions")
        (decisions.where("new").select("digest", "keep_id")
         .repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        return batch.join(decisions, "digest").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, from a newly started index."""
    index = DigestIndex(spark, output_dir(spark, f"digest-index-{uuid.uuid4().hex}"))
    return index.add(read_documents(spark, tables_dir))
