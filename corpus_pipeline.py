"""Raw documents to token ids: select, clean, deduplicate, mix, encode.

Every stage takes ``(spark, docs, sf_dir)``, ``docs`` being what the stage before
has written, and returns a DataFrame.  All but the last return the columns of the
``documents`` table.  ``run`` writes each stage's result as Parquet into the shared
checkpoint folder, so a lost executor never takes the work back by more than a stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.bpe import encode_documents
from blotter.llm.common import read_documents
from blotter.llm.importance import resample_by_labels
from blotter.llm.lines import drop_repeated_lines
from blotter.llm.mixing import mix_sources
from blotter.llm.near import similarity_join
from blotter.session import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling towards good text rejects."""
    labels = spark.read.parquet(posixpath.join(sf_dir, "labels.parquet"))
    return resample_by_labels(docs, labels).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share in one document only."""
    return drop_repeated_lines(docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    surplus = similarity_join(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that all sources are equally large, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mix within each file."""
    return encode_documents(docs).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("select_quality", select_quality),
    ("drop_shared_lines", drop_shared_lines),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("balance_sources", balance_sources),
    ("encode_text", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the encoded documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
