"""Quality selection by importance resampling.

Two generative models are made: how often each hashed word and word pair occurs
in target text (documents labelled good) and in all raw text.  A document's log
importance weight is the sum over its words and pairs of the log ratio of the two.
Adding Gumbel noise to the weights and keeping the k largest draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
import posixpath

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, uniform, set_aside
from blotter.llm.wordhash import blocks, mix, word_hashes
from blotter.session import materialize

#: Hashed words and pairs share this many counters; the two models are two such arrays.
FEATURES = 1 << 16

SMOOTHING = 100

#: Labelled good documents that make the target model, at most.
MAX_EXAMPLES = 20_000

#: Documents of at least this weight are counted as wanted.
MIN_WEIGHT = 0.1


def features(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word and following pair, and where each text's begin."""
    words, starts = word_hashes(run)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    both = np.empty(2 * len(words), dtype=np.int64)
    both[0::2] = words % np.uint64(FEATURES)
    both[1::2][:len(pairs)] = pairs % np.uint64(FEATURES)
    last = starts[1:][starts[1:] > starts[:-1]] - 1
    both[2 * last + 1] = -1
    return both, 2 * starts


def count_features(texts: DataFrame) -> DataFrame:
    """(feature, raw, target): occurrences in all texts and in those flagged ``target``."""
    def count(batches):
        totals = np.zeros((2, FEATURES), dtype=np.int64)
        for batch in batches:
            flags = batch["target"].to_numpy(dtype=bool)
            for first, end, run in blocks(batch["text"].tolist()):
                found, starts = features(run)
                of_target = np.repeat(flags[first:end], np.diff(starts))
                there = found >= 0
                totals[0] += np.bincount(found[there], minlength=FEATURES)
                totals[1] += np.bincount(found[there & of_target], minlength=FEATURES)
        seen = np.flatnonzero(totals[0])
        yield pd.DataFrame({"feature": seen, "raw": totals[0][seen], "target": totals[1][seen]})

    return (texts.mapInPandas(count, "feature long, raw long, target long")
            .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: pd.DataFrame) -> np.ndarray:
    """Log of target over raw probability per feature.

    Both the count in target text and the count to be expected there from the
    raw text are raised by ``SMOOTHING``: a feature seen a few times says little.
    """
    raw, target = np.zeros(FEATURES), np.zeros(FEATURES)
    raw[counts["feature"]] = counts["raw"]
    target[counts["feature"]] = counts["target"]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def importance_weights(docs: DataFrame, is_target: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``: how much likelier the text is under the target model.

    All documents make the raw model, those where ``is_target`` is true the
    target model.  Texts without words weigh 0, and so does every text if there
    is no target text.  An existing column ``log_weight`` is replaced.
    """
    counts = count_features(docs.select(F.col(text_col).alias("text"),
                                        F.coalesce(is_target, F.lit(False)).alias("target"))).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(np.append(log_ratios(counts), 0.0))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        weights = np.zeros(len(texts))
        for first, end, run in blocks(texts.tolist()):
            found, starts = features(run)
            sums = np.append(0.0, np.cumsum(shared.value[found]))
            weights[first:end] = sums[starts[1:]] - sums[starts[:-1]]
        return pd.Series(weights)

    return docs.withColumn("log_weight", weigh(F.col(text_col)))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of doubles, exactly and without sorting.

    Counts the values in 65,536 equal slots between the smallest and the largest,
    then looks only into the slot that holds the k-th, until one value is left.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        slot = F.floor((F.col(column) - low) / ((high - low) / 65_536))
        slots = (values.where(F.col(column).between(low, high)).groupBy(slot.alias("slot"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("low"),
                      F.max(column).alias("high")))
        for found in sorted(slots.collect(), key=lambda row: -row["slot"]):
            if found["rows"] >= k:
                low, high = found["low"], found["high"]
                break
            k -= found["rows"]
    return high


def resample(docs: DataFrame, is_target: Column, min_weight: float = MIN_WEIGHT, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, ``score`` and ``kept``: a weighted draw without replacement.

    As many documents are drawn as have an importance weight of ``min_weight``
    or more.  ``score`` is the log weight plus Gumbel noise hashed from the
    document's id and text; the documents with the largest scores are kept.
    Rows that tie with the last one drawn (equal rows do) are kept too.  Existing
    columns of the three names are replaced.
    """
    chance = uniform(F.col(id_col), F.col(text_col), seed=seed)
    scored = (importance_weights(docs, is_target, text_col)
              .withColumn("score", F.col("log_weight") - F.log(-F.log(chance))))
    scores = materialize(scored.select("log_weight", "score"), "importance-scores")
    wanted = scores.where(F.col("log_weight") >= math.log(min_weight)).count()
    least = kth_largest(scores, "score", wanted) if wanted else math.inf
    return scored.withColumn("kept", F.col("score") >= least)


def resample_by_labels(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``resample`` with the documents labelled ``quality`` 1 as target text.

    If more than ``max_examples`` are labelled so, those with the smallest hashed
    ids are taken; that bound is what allows to broadcast them.
    """
    docs, names = set_aside(docs)
    good = (labels.where("quality = 1").select(F.col("doc_id").alias("_good_id")).distinct()
            .orderBy(F.xxhash64("_good_id"), "_good_id").limit(max_examples))
    flagged = docs.join(F.broadcast(good), docs["doc_id"] == good["_good_id"], "left")
    return resample(flagged, F.col("_good_id").isNotNull()).drop("_good_id").withColumnsRenamed(names)


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its importance weight and whether it is kept."""
    labels = spark.read.parquet(posixpath.join(tables_dir, "labels.parquet"))
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return resample_by_labels(docs, labels).select("doc_id", "log_weight", "score", "kept")
