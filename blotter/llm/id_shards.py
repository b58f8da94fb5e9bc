"""Token ids in binary shards with constant-time access by document key.

A shard is one row of a Parquet folder: the raw ids of consecutive documents in
one binary value, and a minimal perfect hash index of their keys.  The index
gives every key a slot of its own without storing the key; the slot holds a
fingerprint, which tells keys that are not in the shard, and the document's
offset and length in the payload.  Any storage that Spark can write will do.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, tokenizer_file
from blotter.llm.wordhash import mix
from blotter.session import output_dir

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 1 << 18

#: Words kept with their ids in each Python worker; a full table starts anew.
MAX_WORDS = 600_000
MAX_KEPT_WORD = 64

#: Punctuation that may follow a word's letters, and how many runs of it are kept with their ids.
MARKS = "!#$%&*+,-./:;=>?@\\^_|~)]}"
MAX_MARKS = 10_000

SHARD_SCHEMA = ("part int, shard int, first_id long, last_id long, start long, n_ids long, width int, "
                "keys array<long>, repeats array<int>, seeds binary, fingerprints binary, offsets binary, "
                "lengths binary, ids binary")


class WordEncoder:
    """A tokenizer for which white space only separates, with the ids of known words kept.

    Its pieces never reach over a space or line end, so a text's ids are those of
    its words one after the other.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(content)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.codes = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": b""}

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, dtype=f"<u{self.width}")
                for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words not seen before.

        A word is often letters with punctuation after them, and these are pieces of
        their own.  English letters reach the merge model unchanged but for their
        case, so it is asked directly, once for all words with the same letters.
        Words of other letters are encoded as one text and told apart afterwards: a
        run of letters has one token that ends a word.
        """
        found, plain, stems, tails = {}, [], [], []
        merge, codes, known = self.tokenizer.model.tokenize, self.codes, self.words
        for word in words:
            stem = word.rstrip(MARKS)
            if not stem.isalpha():
                continue
            tail = word[len(stem):]
            if tail and tail not in self.marks:
                if len(self.marks) > MAX_MARKS:
                    continue
                self.marks[tail] = self._tokenize([tail])[0].tobytes()
            if stem.isascii():
                letters = stem.lower()
                ids = known.get(letters) or found.get(letters)
                if ids is None:
                    ids = found[letters] = b"".join([codes[token.id] for token in merge(letters)])
                found[word] = ids + self.marks[tail]
            elif stem.lower().isalpha():
                plain.append(word)
                stems.append(stem)
                tails.append(self.marks[tail])
        (ids,) = self._tokenize([" ".join(stems)])
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.width).tolist()
        if len(ends) == len(stems):
            data = ids.tobytes()
            found.update((word, data[first:end] + tail)
                         for word, first, end, tail in zip(plain, [0, *ends], ends, tails))
        others = [word for word in words if word not in found]
        found.update((word, ids.tobytes()) for word, ids in zip(others, self._tokenize(others)))
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned integers of ``width`` bytes."""
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.words.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        if new:
            found = self._new(list({words[i] for i in new}))
            for i in new:
                ids[i] = found[words[i]]
            if len(self.words) > MAX_WORDS:
                self.words = {"": b""}
            self.words.update((word, own) for word, own in found.items() if len(word) <= MAX_KEPT_WORD)
        return b"".join(ids)


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> WordEncoder:
    """One encoder per Python worker and tokenizer, kept between tasks."""
    return WordEncoder(content)


def hashed_keys(keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Hash of each id and its count of earlier rows with that id."""
    return mix(mix(keys.astype(np.int64).view(np.uint64)) + repeats.astype(np.uint64))


def slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Slot of each hash: its bucket's seed either names the slot or says how to hash again."""
    own = seeds[(hashes % np.uint64(len(seeds))).astype(np.int64)]
    again = mix(hashes + np.abs(own).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)
    return np.where(own < 0, -own - 1, again.astype(np.int64))


def perfect_seeds(hashes: np.ndarray) -> np.ndarray:
    """Seeds that send distinct hashes to the slots 0 to n - 1, one each.

    Buckets of about three keys are placed from the largest on; each takes the
    first seed that sends all its keys to free slots.  Single keys come last and
    are told their slot.
    """
    size = len(hashes)
    seeds = np.zeros(size // 3 + 1, dtype=np.int64)
    buckets = (hashes % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets, minlength=len(seeds))
    ends = np.cumsum(counts)
    free = np.ones(size, dtype=bool)
    tries = np.arange(1, 65, dtype=np.uint64)[:, None]
    for bucket in np.argsort(-counts, kind="stable"):
        own = hashes[order[ends[bucket] - counts[bucket]:ends[bucket]]]
        if len(own) < 2:
            break
        base = 0
        while not seeds[bucket]:
            steps = tries + np.uint64(base)
            found = (mix(own + steps * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)
            found.sort(axis=1)
            fits = free[found].all(axis=1) & (found[:, 1:] != found[:, :-1]).all(axis=1)
            if fits.any():
                seeds[bucket] = base + fits.argmax() + 1
                free[found[fits.argmax()]] = False
            base += len(tries)
    single = np.flatnonzero(counts == 1)
    seeds[single] = -np.flatnonzero(free)[:len(single)] - 1
    return seeds


class Shard:
    """One stored shard, opened for access by key."""

    def __init__(self, row):
        self.seeds = np.frombuffer(row.seeds, dtype="<i8")
        self.fingerprints = np.frombuffer(row.fingerprints, dtype="<u4")
        self.offsets = np.frombuffer(row.offsets, dtype="<u4")
        self.lengths = np.frombuffer(row.lengths, dtype="<u4")
        self.ids = np.frombuffer(row.ids, dtype=f"<u{row.width}")

    def find(self, keys: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and lengths of documents; the length of an absent key is -1."""
        hashes = hashed_keys(keys, repeats)
        at = slots(hashes, self.seeds, len(self.offsets))
        there = self.fingerprints[at] == (hashes >> np.uint64(32)).astype(np.uint32)
        return self.offsets[at].astype(np.int64), np.where(there, self.lengths[at].astype(np.int64), -1)


def pack_shard(keys: list[int], repeats: list[int], payload: list[bytes], width: int) -> dict:
    """The columns of one shard that hold its documents and index."""
    lengths = np.array([len(ids) // width for ids in payload])
    hashes = hashed_keys(np.array(keys), np.array(repeats))
    seeds = perfect_seeds(hashes)
    by_slot = np.argsort(slots(hashes, seeds, len(hashes)))
    return {"first_id": keys[0], "last_id": keys[-1], "n_ids": int(lengths.sum()), "width": width,
            "keys": list(keys), "repeats": list(repeats), "seeds": seeds.astype("<i8").tobytes(),
            "fingerprints": (hashes >> np.uint64(32)).astype("<u4")[by_slot].tobytes(),
            "offsets": (np.cumsum(lengths) - lengths).astype("<u4")[by_slot].tobytes(),
            "lengths": lengths.astype("<u4")[by_slot].tobytes(), "ids": b"".join(payload)}


def write_token_shards(docs: DataFrame, path: str, tokenizer: bytes | None = None, end_id: int = END_ID,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to the new folder ``path`` in ascending order of id.

    ``end_id`` follows each document.  Null counts as empty.  Rows with the same
    id are all stored, ordered by text.  Rows without an id are left out, since
    nothing could ask for them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file(DEFAULT_TOKENIZER))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], dtype=f"<u{encoder.width}").tobytes()
        part, start, number, size = TaskContext.get().partitionId(), 0, 0, 0
        keys, repeats, payload = [], [], []

        def close() -> pd.DataFrame:
            nonlocal start, number, size
            row = {"part": part, "shard": number, "start": start, **pack_shard(keys, repeats, payload, encoder.width)}
            start, number, size = start + row["n_ids"], number + 1, 0
            keys.clear(), repeats.clear(), payload.clear()
            return pd.DataFrame([row])

        last = None
        for batch in batches:
            for key, text in zip(batch["id"].tolist(), batch["text"]):
                ids = encoder.encode(text or "") + end
                if keys and size + len(ids) > SHARD_IDS * encoder.width:
                    yield close()
                repeat = last[1] + 1 if last and last[0] == key else 0
                last = key, repeat
                keys.append(key)
                repeats.append(repeat)
                payload.append(ids)
                size += len(ids)
        if keys:
            yield close()

    (docs.where(F.col(id_col).isNotNull())
     .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInPandas(shards, SHARD_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of all stored documents, looked up by key in their shards.

    ``start`` counts the ids of all documents before, over all shards; ``ids``
    holds little-endian unsigned 32-bit integers, the end id last.
    """
    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before.alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                offsets, lengths = shard.find(np.array(row.keys), np.array(row.repeats))
                yield pd.DataFrame({
                    "doc_id": row.keys, "start": row.before + row.start + offsets,
                    "ids": [shard.ids[offset:offset + length].astype("<u4").tobytes()
                            for offset, length in zip(offsets, lengths)]})

    # One small row for each task that wrote, so the payloads need not move.
    return stored.join(F.broadcast(parts), "part").mapInPandas(documents, "doc_id long, start long, ids binary")


def fetch(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document, or None if it is not stored.

    The shards' key ranges, which Parquet keeps as statistics, leave one shard to
    read; of several rows with the id it returns the first.
    """
    found = (spark.read.schema(SHARD_SCHEMA).parquet(path)
             .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
             .orderBy("part", "shard").limit(2).drop("keys", "repeats").collect())
    for row in found:
        shard = Shard(row)
        (offset,), (length,) = shard.find(np.array([doc_id]), np.array([0]))
        if length >= 0:
            return shard.ids[offset:offset + length].tolist()
    return None


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written shards."""
    path = output_dir(spark, f"token-shards-{uuid.uuid4().hex}")
    write_token_shards(read_documents(spark, tables_dir), path)
    stored = read_token_shards(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
