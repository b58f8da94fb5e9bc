"""Removal of lines that many documents share.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Every document's distinct keys are exploded as 16-byte digests and counted; only
the digests of repeated lines travel back to their documents, where the text is
put together again from the lines that stay.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import packed, read_documents
from blotter.session import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key, or None if the key has under ``min_chars`` characters."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    A repeated line stays in the document with the largest id that has it, as
    often as it occurs there.  Keys under ``min_chars`` characters never count.
    Adds ``n_lines`` (before dropping) and ``n_dropped``; existing columns of
    these names are replaced.  A null text becomes an empty one, which is one
    empty line.  Rows of one id are one document.  Rows without an id are not
    counted and keep all lines.
    """
    @F.pandas_udf("array<binary>")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(
            {line_digest(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, dropped):
            lines = (text or "").encode().split(b"\n")
            gone = set(drop) if drop is not None else None
            stay = [x for x in lines if line_digest(x, min_chars) not in gone] if gone else lines
            rows.append((b"\n".join(stay).decode(), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    lines = materialize(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.explode(digests(F.col(text_col))).alias("line")),
        "line-digests")
    repeated = materialize(
        lines.groupBy("line").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("stays_in"))
        .where(F.col("docs") >= min_docs).select("line", "stays_in"), "repeated-lines")
    dropped = (lines.join(repeated, "line").where(F.col("id") != F.col("stays_in"))
               .groupBy("id").agg(F.collect_set("line").alias("dropped")))
    joined = packed(docs).join(dropped, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    cleaned = joined.select("row", without(F.col(f"row.`{text_col}`"), F.col("dropped")).alias("new"))
    kept = [F.col("new.text").alias(name) if name == text_col else F.col(f"row.`{name}`")
            for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return cleaned.select(*kept, "new.n_lines", "new.n_dropped")


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the text that stays."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
