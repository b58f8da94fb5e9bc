"""Small pieces that several corpus operators share."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names).

    Read where the job is planned, so that executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` without names that begin with an underscore, and how to rename the columns back.

    Operators call their own inner columns so.
    """
    names = {f"set aside {i}": name for i, name in enumerate(docs.columns) if name.startswith("_")}
    return docs.withColumnsRenamed({name: aside for aside, name in names.items()}), names


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one struct ``row``, so that no name can clash in a join."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def uniform(*parts: Column, seed: int) -> Column:
    """A number above 0 and below 1 that depends only on ``seed`` and the values of ``parts``.

    Recomputing a lost task draws the same number again, which ``rand()``
    promises only for an unchanged order of rows.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)
