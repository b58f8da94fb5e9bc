"""Byte-level BPE encoding and decoding with a finite-state transducer.

Byte-pair merging looks at a whole word before it knows the first token.  The
transducer reads the word once from left to right instead.  Its states are sets
of hypotheses "this token has ended, and so much of the next one has been read";
of all tokens that could end at a byte, exactly one continues a sequence that
merging would make.  No hypothesis is older than the longest token, so tokens are
certain, and emitted, after a bounded lookahead.  States and transitions are made
when a text first needs them and are kept for later texts.

The result equals byte-pair merging because a sequence of tokens is what merging
yields exactly if merging any two neighbours' bytes yields these two tokens.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import getitem

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, tokenizer_file

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

#: Split of a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded words and transducer states that a Python worker keeps; a full table is
#: emptied and fills again, so memory is bounded and results never change.
MAX_WORDS = 250_000
MAX_STATES = 250_000

#: Longer words are encoded but not kept.
MAX_KEPT_WORD = 64

#: Bytes of one piece that are read before its certain tokens are emitted.
MAX_RUN = 4096

ROOT = 0


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def packed(*hypotheses: tuple[int | None, int]) -> bytes:
    """A state's hypotheses in few bytes.

    Each is the token that ended last, if any, and the node of the vocabulary's trie reached since.
    """
    return b"".join([struct.pack("<II", 0 if before is None else before + 1, node) for before, node in hypotheses])


def unpacked(hypotheses: bytes) -> list[tuple[int | None, int]]:
    return [(before - 1 if before else None, node) for before, node in struct.iter_unpack("<II", hypotheses)]


class State(dict):
    """Next states by byte; a missing one is made when it is first asked for."""

    __slots__ = ("machine", "hypotheses", "ids", "length")

    def __missing__(self, byte: int) -> State:
        state = self[byte] = self.machine.after(self.hypotheses, byte)
        return state


class Transducer:
    """Encodes one piece of text; ``ranks`` holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.written = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.children: dict[int, int] = {}
        self.depths = [0]
        self.inner: set[int] = set()
        self.token_at: dict[int, int] = {}
        nodes = 1
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                self.inner.add(node)
                key = node << 8 | byte
                node = self.children.get(key, nodes)
                if node == nodes:
                    self.children[key] = node
                    self.depths.append(self.depths[key >> 8] + 1)
                    nodes += 1
            self.token_at[node] = rank
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.unreachable: set[int] = set()
        self.states: dict[bytes, State] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states made so far; their links are cut, so the memory is free at once."""
        for state in self.states.values():
            state.clear()
        self.states = {}
        self.start = self._state(packed((None, ROOT)))

    def _state(self, hypotheses: bytes) -> State:
        state = self.states.get(hypotheses)
        if state is None:
            state = self.states[hypotheses] = State()
            state.machine, state.hypotheses = self, hypotheses
            token, _ = unpacked(hypotheses[-8:])[0]
            state.ids = b"" if token is None else self.written[token]
            state.length = 0 if token is None else len(self.tokens[token])
        return state

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte.

        A token that merging never makes from its own bytes has no halves either
        and is marked unreachable.
        """
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(left + right, token), i)
                               for i, (left, right) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    self.unreachable.add(token)
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _may_follow(self, token: int, before: int | None) -> bool:
        """Whether merging the bytes of both leaves exactly these two tokens.

        Takes the merges inside both tokens back, newest first.  If the parts
        that meet at the border could merge before the merge just taken back,
        merging would have joined them and never made the pair.  Of merges of
        equal rank the left one comes first.
        """
        self._halves(token)
        if token in self.unreachable:
            return False
        if before is None:
            return True
        left, right, until = before, token, len(self.token_at) + 1
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], until) < until:
                return False
            left_parts, right_parts = self._halves(left), self._halves(right)
            if left_parts and (left > right or not right_parts):
                left, until = left_parts[1], left
            elif right_parts:
                right, until = right_parts[0], right + 1
            else:
                return True

    def after(self, hypotheses: bytes, byte: int) -> State:
        """The state that follows; its last hypothesis has the token that ends at the byte."""
        going, ended = [], None
        for before, node in unpacked(hypotheses):
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            if child in self.inner:
                going.append((before, child))
            token = self.token_at.get(child)
            if token is not None and ended is None and self._may_follow(token, before):
                ended = token
        return self._state(packed(*going, (ended, ROOT)))

    @staticmethod
    def _ends(trail: list[State], end: int) -> list[int]:
        """Where the tokens of the first ``end`` bytes end, last one first."""
        ends = []
        while end:
            ends.append(end)
            end -= trail[end].length
        return ends

    def encode(self, piece: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return self.written[whole]
        if len(self.states) >= MAX_STATES:
            self.forget()
        if len(piece) <= MAX_RUN:
            trail = list(accumulate(piece, getitem, initial=self.start))
            return b"".join([trail[end].ids for end in reversed(self._ends(trail, len(piece)))])
        out, trail = [], [self.start]
        for first in range(0, len(piece), MAX_RUN):
            if len(self.states) >= 2 * MAX_STATES:
                reached = trail[-1].hypotheses
                self.forget()
                trail[-1] = self._state(reached)
            trail += accumulate(piece[first + 1:first + MAX_RUN], getitem, initial=trail[-1][piece[first]])
            # Every way on passes a place where a living hypothesis began.  Tokens up to
            # the last end that all ways to these places share are certain.
            begun = [len(trail) - 1 - self.depths[node] for _, node in unpacked(trail[-1].hypotheses)]
            shared = set.intersection(*(set(self._ends(trail, place)) for place in begun))
            certain = max(shared, default=0)
            out += [trail[end].ids for end in reversed(self._ends(trail, certain))]
            del trail[1:certain + 1]
        out += [trail[end].ids for end in reversed(self._ends(trail, len(trail) - 1))]
        return b"".join(out)


class Codec:
    """Texts to token ids and back, ids being little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.token_bytes = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def forget(self) -> None:
        """Give back the memory of words and states; later texts make them anew."""
        self.words.clear()
        self.transducer.forget()

    def _pieces(self, text: str) -> bytes:
        return b"".join([self.transducer.encode(piece.encode()) for piece in self.split(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        A single space between other characters always begins a new piece, so
        texts are cut there and the ids of each word are looked up.  A text with
        more white space at some word's edge is split as a whole.
        """
        first, *words = text.split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            for i, word in enumerate(words):
                if ids[i] is None:
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._pieces(text)
                    ids[i] = self.words.get(word) or self._pieces(" " + word)
                    if len(word) <= MAX_KEPT_WORD:
                        if len(self.words) >= MAX_WORDS:
                            self.words.clear()
                        self.words[word] = ids[i]
        if words and (not first or first[-1].isspace()):
            return self._pieces(text)
        return self._pieces(first) + b"".join(ids)

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of each chunk of ids as far as its characters are complete.

        The bytes of a character may be spread over tokens and chunks; the
        decoder's state carries the unfinished ones over.  Bytes that are not
        UTF-8 become replacement characters.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            ids = np.frombuffer(chunk, dtype="<u4").tolist()
            yield decoder.decode(b"".join(map(self.token_bytes.__getitem__, ids)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """One codec per Python worker and vocabulary, kept between tasks."""
    return Codec(parse_ranks(content))


class BytePairs:
    """Column functions for one vocabulary, given as the content of its rank file."""

    def __init__(self, spark: SparkSession, ranks_file: bytes):
        shared = spark.sparkContext.broadcast(ranks_file)

        # Texts are taken out of the Arrow batch one by one, so that no worker holds a batch
        # twice, and workers that wait for other tasks hold no tables.
        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            own = codec(shared.value)
            for texts in batches:
                yield pa.array((own.encode(text.as_py() or "") for text in texts), pa.binary(), size=len(texts))
            own.forget()

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            own = codec(shared.value)
            return ids.map(lambda data: "".join(own.decode_stream([data or b""])))

        @F.pandas_udf("token_ids binary, text string")
        def there_and_back(texts: pd.Series) -> pd.DataFrame:
            own = codec(shared.value)
            ids = [own.encode(text or "") for text in texts]
            return pd.DataFrame({"token_ids": ids, "text": ["".join(own.decode_stream([data])) for data in ids]})

        self._encode, self._decode, self._round_trip = encode, decode, there_and_back

    def encode(self, text: Column) -> Column:
        """Binary column: the text's ids as little-endian unsigned 32-bit integers.

        Null counts as empty and has no ids.
        """
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of a column that ``encode`` made; null and empty give empty text."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of ``token_ids`` and the ``text`` decoded from them, for checks.

        ``decode(encode(text))`` is the same, but Spark may encode twice for it.
        """
        return self._round_trip(text)


def encode_documents(docs: DataFrame, ranks_file: bytes | None = None,
                     text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary, see ``BytePairs.encode``) and ``n_tokens``.

    Existing columns of these names are replaced; no row is dropped or joined.
    """
    pairs = BytePairs(docs.sparkSession, ranks_file or tokenizer_file(DEFAULT_RANKS))
    return (docs.withColumn("token_ids", pairs.encode(F.col(text_col)))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    pairs = BytePairs(spark, tokenizer_file(DEFAULT_RANKS))
    both = read_documents(spark, tables_dir).select("doc_id", pairs.round_trip(F.col("text")).alias("both"))
    return both.select("doc_id", (F.octet_length("both.token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("both.token_ids", 256).alias("ids_sha256"),
                       F.sha2("both.text", 256).alias("decoded_sha256"))
