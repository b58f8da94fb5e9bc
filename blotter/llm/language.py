"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of length two, one and none, filled
from its training texts and then frozen.  A byte seen after its two predecessors
costs the bits of its share there; otherwise the escape symbol's bits are paid
and the next shorter context is asked, down to an even choice of all bytes.  The
language whose tree codes a text in the fewest bits is the prediction.

Code lengths depend only on three bytes, so the frozen trees are laid out as one
table of seen triples and the cost of a whole text is a few array look-ups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents
from blotter.llm.wordhash import blocks

UNDETERMINED = "und"

#: Every text is coded as if two line ends stood before it.
START = b"\n\n"

HAS_LETTER = regex.compile(r"\p{L}").search


def triples(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text byte with its two predecessors as one number, and the texts' lengths."""
    lengths = np.array([len(text) for text in run])
    data = np.frombuffer(START + START.join(run), dtype=np.uint8).astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    inside = np.ones(len(codes), dtype=bool)
    ends = np.cumsum(lengths + 2)[:-1] - 2
    inside[ends] = inside[ends + 1] = False
    return codes[inside], lengths


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with the sums of their counts."""
    if not len(codes):
        return codes, counts
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first)


def count_triples(texts: DataFrame) -> DataFrame:
    """(lang, code, n) over all of ``texts``, which has columns ``lang`` and ``text``."""
    def count(batches):
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                parts = [np.unique(triples(run)[0], return_counts=True)
                         for _, _, run in blocks(own.tolist())]
                codes, counts = summed(*(np.concatenate(side) for side in zip(*parts)))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    return (texts.mapInPandas(count, "lang string, code int, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Frozen code lengths, in bits, of every byte after two others, per language.

    The size depends on how many different byte triples the languages use (at
    most 2**24), not on the amount of text.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.codes = np.unique(counts["code"].to_numpy(dtype=np.int32))
        self.seen = np.empty((len(self.langs), len(self.codes)), dtype=np.float32)
        self.escape = np.empty((len(self.langs), 1 << 16), dtype=np.float32)
        self.shorter = np.empty((len(self.langs), 1 << 16), dtype=np.float32)
        for i, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            code, n = own["code"].to_numpy(dtype=np.int64), own["n"].to_numpy(dtype=np.float64)
            none = self._costs(code & 0xFF, n, 256, np.full(256, 8.0))[0]
            self.shorter[i] = self._costs(code & 0xFFFF, n, 1 << 16, np.tile(none, 256))[0]
            totals = np.bincount(code >> 8, n, 1 << 16)
            kinds = np.bincount(code >> 8, minlength=1 << 16)
            self.escape[i] = self._bits(kinds, totals + kinds)
            unseen = self.escape[i][self.codes >> 8] + self.shorter[i][self.codes & 0xFFFF]
            at = np.searchsorted(self.codes, code)
            unseen[at] = self._bits(n, (totals + kinds)[code >> 8])
            self.seen[i] = unseen
        self._slots: np.ndarray | None = None

    @staticmethod
    def _bits(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Code length of a share; nothing is paid in a context that was never seen."""
        return np.where(whole > 0, np.log2(np.maximum(whole, 1)) - np.log2(np.maximum(part, 1)), 0.0)

    def _costs(self, symbols: np.ndarray, n: np.ndarray, size: int,
               otherwise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Costs of all (context, byte) numbers below ``size``, 256 bytes to a context."""
        counts = np.bincount(symbols, n, size).reshape(-1, 256)
        kinds = (counts > 0).sum(axis=1, keepdims=True)
        whole = counts.sum(axis=1, keepdims=True) + kinds
        escape = self._bits(kinds, whole)
        costs = np.where(counts > 0, self._bits(counts, whole), escape + otherwise.reshape(-1, 256))
        return costs.ravel(), escape.ravel()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def code_lengths(self, run: list[bytes]) -> np.ndarray:
        """Bits per text and language."""
        if self._slots is None:
            self._slots = np.full(1 << 24, -1, dtype=np.int32)
            self._slots[self.codes] = np.arange(len(self.codes), dtype=np.int32)
        codes, lengths = triples(run)
        slots = self._slots[codes]
        new = np.flatnonzero(slots < 0)
        bounds = np.append(0, np.cumsum(lengths))
        bits = np.empty((len(run), len(self.langs)))
        for i in range(len(self.langs)):
            costs = self.seen[i][slots]
            costs[new] = self.escape[i][codes[new] >> 8] + self.shorter[i][codes[new] & 0xFFFF]
            sums = np.append(0.0, np.cumsum(costs, dtype=np.float64))
            bits[:, i] = sums[bounds[1:]] - sums[bounds[:-1]]
        return bits


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> ContextTrees | None:
    """Context trees of every language in ``docs``; None if no row has both language and text."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = count_triples(known).toPandas()
    return ContextTrees(counts) if len(counts) else None


def predict_language(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability among all learned.

    A text that is null or has no letter gets ``und`` and 0, as every text does
    if nothing was learned.  Of equally short codes the alphabetically first
    language wins.  Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for first, end, run in blocks(texts.tolist()) if own else ():
            bits = own.code_lengths(run)
            best = bits.argmin(axis=1)
            chances = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            for i, text in enumerate(texts.iloc[first:end], start=first):
                if text and HAS_LETTER(text):
                    langs[i] = own.langs[best[i - first]]
                    scores[i] = 1 / chances[i - first].sum()
        return pd.DataFrame({"lang": langs, "score": scores})

    return (docs.withColumn("lang_pred", predict(F.col(text_col)))
            .withColumn("score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))


def is_held_out(id_col: Column) -> Column:
    """A third of all ids, which training leaves out so that predictions can be scored."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", is_held_out(F.col("doc_id")))
    trees = learn_languages(docs.where(~F.col("held_out")))
    return (predict_language(docs.select("doc_id", "held_out", "text"), trees)
            .select("doc_id", "held_out", "lang_pred", "score"))
