"""Missing-value tokens and text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that records systems export for "no value"; they read as null.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan"]


def null_token_to_null(col: Column | str) -> Column:
    """The column with every null token replaced by null; other text kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(col: Column | str) -> Column:
    """True for null or a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(NULL_TOKENS)


def with_folded(values: DataFrame, column: str, name: str) -> DataFrame:
    """``values`` with ``column`` freed of outer white space and case as ``name``, for comparisons.

    Folds fully, so "Straße" meets "STRASSE", which Spark's own functions don't.  Meant for
    distinct values, of which there are few.
    """
    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.str.strip().str.casefold()

    return values.withColumn(name, folded(F.col(column)))


def text_or_empty(col: Column | str) -> Column:
    """Value as text, empty text when null (for labels built from parts)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))
