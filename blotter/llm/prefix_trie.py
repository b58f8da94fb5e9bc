"""Prefix trie of conversations, some of which branch off others.

A branch shares the first turns of its base conversation and stores only its own
ones.  Whole conversations are never put together: a sequence of turns has a
fingerprint in a monoid, a polynomial of its turns' hashes modulo 2**64, so the
fingerprint of any prefix of a branch follows from three running products: that of
the base's head, and those of the own turns up to the branching point and up to the
prefix's end.

Every prefix refers to the stored hash of its last turn.  Equal fingerprints make a
trie node only if these references and the prefixes before them agree too, which by
induction means equal turns throughout; otherwise all is done again with another
polynomial.

A node's statistics cover a subtree of any depth without walking it: each
conversation owns the nodes of which it is the smallest member, these form one
chain, and a subtree's chains belong to the members of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.session import materialize

#: Pairs of odd multipliers; a later one is used only if an earlier one makes prefixes clash.
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 62, (8, 2), dtype=np.uint64) * np.uint64(8) + np.uint64(5)

#: Nodes of a chain, or members of a node, that are put together at once.
CHUNK = 4096

NODE = ["depth", "prefix_a", "prefix_b"]
_SCAN_SCHEMA = ("conv_id long, piece int, last boolean, position long, n_chars long, turn_a long, turn_b long, "
                "sum_a long, sum_b long")


def powers(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """``base`` to the power of every exponent, modulo 2**64."""
    result, square, rest = np.ones(len(exponents), dtype=np.uint64), np.array([base]), exponents.astype(np.uint64)
    while rest.any():
        result = np.where(rest & np.uint64(1), result * square, result)
        square, rest = square * square, rest >> np.uint64(1)
    return result


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def running_sums(batches: Iterable[pd.DataFrame], bases: np.ndarray) -> Iterator[pd.DataFrame]:
    """Position and fingerprint up to every turn, as far as one partition of sorted turns knows.

    Marks the partition's last row, where a later partition may have to go on.
    """
    piece, conversation, length, sums = TaskContext.get().partitionId(), None, 0, np.zeros(2, dtype=np.uint64)
    waiting = None
    for batch in batches:
        if batch.empty:
            continue
        ids, rows = batch["conv_id"].to_numpy(), np.arange(len(batch))
        turns = np.frombuffer(b"".join(batch["turn_hash"]), dtype="<u8").reshape(-1, 2)
        first = np.append(ids[0] != conversation, ids[1:] != ids[:-1])
        start = np.maximum.accumulate(np.where(first, rows, 0))
        going_on = np.cumsum(first) == 0
        position = rows - start + 1 + np.where(going_on, length, 0)
        found = {"conv_id": ids, "piece": piece, "last": False, "position": position, "n_chars": batch["n_chars"]}
        for k, (name, base) in enumerate(zip("ab", bases)):
            total = np.cumsum(turns[:, k] * powers(base, rows), dtype=np.uint64)
            own = (total - np.append(np.uint64(0), total)[start]) * powers(inverse(base), start)
            before = powers(base, np.array([length]))
            own[going_on] = sums[k] + before * total[going_on]
            found |= {f"turn_{name}": turns[:, k].view(np.int64), f"sum_{name}": own.view(np.int64)}
            sums[k] = own[-1]
        conversation, length = ids[-1], position[-1]
        if waiting is not None:
            yield waiting
        waiting = pd.DataFrame(found)
    if waiting is not None:
        waiting.loc[waiting.index[-1], "last"] = True
        yield waiting


def earlier_pieces(ends: list[Row], bases: np.ndarray) -> list[tuple]:
    """For each partition that goes on with a conversation: its turns and fingerprint before it.

    ``ends`` has the last row of every partition, so there are no more than partitions.
    """
    found, before = [], None
    for end in sorted(ends, key=lambda row: row["piece"]):
        length, sums = end["position"], [end["sum_a"] % 2**64, end["sum_b"] % 2**64]
        if before:
            found.append((before[0], end["piece"], before[1], *[(x + 2**63) % 2**64 - 2**63 for x in before[2]]))
            if before[0] == end["conv_id"]:
                sums = [(old + pow(int(base), before[1], 2**64) * new) % 2**64
                        for old, new, base in zip(before[2], sums, bases)]
                length += before[1]
        before = end["conv_id"], length, sums
    return found


def fingerprints(turns: DataFrame, bases: np.ndarray) -> DataFrame:
    """Every turn with its position in its conversation and the fingerprint up to it."""
    spark = turns.sparkSession
    scanned = materialize(turns.mapInPandas(lambda batches: running_sums(batches, bases), _SCAN_SCHEMA), "turn-sums")
    ends = scanned.where("last").select("conv_id", "piece", "position", "sum_a", "sum_b").collect()
    before = earlier_pieces(ends, bases)
    if not before:
        return scanned
    earlier = F.broadcast(spark.createDataFrame(
        before, "conv_id long, piece int, n_before long, before_a long, before_b long"))

    @F.pandas_udf("sum_a long, sum_b long")
    def after(count: pd.Series, before_a: pd.Series, before_b: pd.Series, sum_a: pd.Series,
              sum_b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            name: (_bits(old) + powers(base, count.to_numpy()) * _bits(new)).view(np.int64)
            for name, base, old, new in zip(("sum_a", "sum_b"), bases, (before_a, before_b), (sum_a, sum_b))})

    moved = (scanned.join(earlier, ["conv_id", "piece"])
             .withColumn("sums", after("n_before", "before_a", "before_b", "sum_a", "sum_b"))
             .withColumns({"position": F.col("position") + F.col("n_before"),
                           "sum_a": F.col("sums.sum_a"), "sum_b": F.col("sums.sum_b")}))
    return materialize(scanned.join(earlier, ["conv_id", "piece"], "left_anti")
                       .unionByName(moved.select(scanned.columns)), "turn-sums")


def _bits(values: pd.Series) -> np.ndarray:
    return np.ascontiguousarray(values.to_numpy(dtype=np.int64)).view(np.uint64)


def prefixes(turns: DataFrame, branches: DataFrame, most: int, bases: np.ndarray) -> DataFrame:
    """A row for every conversation and number of its first turns, with their fingerprint.

    ``parent_a`` and ``parent_b`` are the fingerprint without the last turn, and ``ends`` tells
    whether this is the whole conversation.
    """
    known = fingerprints(turns, bases)
    turn = F.struct("position", "n_chars", "turn_a", "turn_b", "sum_a", "sum_b")
    conversations = materialize(
        known.groupBy("conv_id").agg(F.max("position").alias("n_turns"), F.sort_array(F.collect_list(
            F.when(F.col("position") <= most, turn))).alias("head")), "conversation-heads")
    base_heads = conversations.select(F.col("conv_id").alias("base_id"), F.col("head").alias("base_head"))
    plans = (conversations.join(branches, "conv_id", "left").join(base_heads, "base_id", "left")
             .withColumn("skipped", F.coalesce("n_head", F.lit(0)))
             .withColumn("taken", F.least("skipped", F.coalesce(F.size("base_head"), F.lit(0))))
             .withColumn("length", F.col("taken") + F.greatest(F.col("n_turns") - F.col("skipped"), F.lit(0))))
    plans = materialize(plans.drop("base_id", "n_head"), "conversation-plans")

    def sums_at(head: str, position: Column, name: str) -> Column:
        return F.coalesce(F.get(F.col(head), position - 1)[name], F.lit(0))

    columns = ["prefix_a", "prefix_b", "parent_a", "parent_b", "turn_a", "turn_b", "n_chars"]
    roots = plans.select("conv_id", *[F.lit(0).alias(name) for name in ["depth", *columns]],
                         (F.col("length") == 0).alias("ends"))
    depth = F.col("depth")
    heads = (plans.where("taken > 0").withColumn("depth", F.explode(F.sequence(F.lit(1), "taken")))
             .select("conv_id", "depth", *[sums_at("base_head", at, f"sum_{x}").alias(f"{name}_{x}")
                                           for name, at in (("prefix", depth), ("parent", depth - 1)) for x in "ab"],
                     *[F.get("base_head", depth - 1)[name].alias(name) for name in columns[4:]],
                     (depth == F.col("length")).alias("ends")))

    @F.pandas_udf("prefix_a long, prefix_b long, parent_a long, parent_b long")
    def joined(taken: pd.Series, skipped: pd.Series, position: pd.Series, head_a: pd.Series, head_b: pd.Series,
               cut_a: pd.Series, cut_b: pd.Series, turn_a: pd.Series, turn_b: pd.Series, sum_a: pd.Series,
               sum_b: pd.Series) -> pd.DataFrame:
        found = {}
        for x, base, head, cut, last, total in zip(
                "ab", bases, (head_a, head_b), (cut_a, cut_b), (turn_a, turn_b), (sum_a, sum_b)):
            moved = powers(base, taken.to_numpy()) * powers(inverse(base), skipped.to_numpy())
            whole = _bits(head) + moved * (_bits(total) - _bits(cut))
            before = whole - moved * powers(base, position.to_numpy() - 1) * _bits(last)
            found |= {f"prefix_{x}": whole.view(np.int64), f"parent_{x}": before.view(np.int64)}
        return pd.DataFrame(found)

    borders = plans.where("n_turns > skipped").select(
        "conv_id", "taken", "skipped", "length",
        *[sums_at("base_head", F.col("taken"), f"sum_{x}").alias(f"head_{x}") for x in "ab"],
        *[sums_at("head", F.col("skipped"), f"sum_{x}").alias(f"cut_{x}") for x in "ab"])
    own = (known.join(borders, "conv_id").where("position > skipped")
           .withColumn("found", joined("taken", "skipped", "position", "head_a", "head_b", "cut_a", "cut_b",
                                       "turn_a", "turn_b", "sum_a", "sum_b"))
           .withColumn("depth", F.col("position") - F.col("skipped") + F.col("taken"))
           .select("conv_id", "depth", "found.*", "turn_a", "turn_b", "n_chars",
                   (F.col("depth") == F.col("length")).alias("ends")))
    return materialize(roots.unionByName(heads).unionByName(own), "conversation-prefixes")


def trie_nodes(found: DataFrame) -> DataFrame | None:
    """Nodes of the trie; None if different prefixes have the same fingerprint."""
    references = ["turn_a", "turn_b", "parent_a", "parent_b"]
    nodes = materialize(
        found.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").alias("n_chars"),
            *[F.min(name).alias(name) for name in references],
            *[F.max(name).alias(f"other_{name}") for name in references]), "trie-nodes")
    clash = " OR ".join(f"{name} != other_{name}" for name in references)
    return None if nodes.where(clash).limit(1).count() else nodes.drop(*[f"other_{name}" for name in references])


def subtree_sums(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every shared node; ``nodes`` has ``n_children``.

    What a conversation's own chain of nodes adds up to counts for every node of which
    it is a member, less what the node's smallest member owns above it.
    """
    saved = (F.col("n_convs") - 1) * F.col("n_chars")
    chains = nodes.groupBy("conv_id").agg(
        F.sum(saved).alias("saved"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"),
        F.greatest(F.max(F.when(F.col("n_convs") > 1, F.col("depth"))), F.min("depth") - 1).alias("shared_to"))
    sums = (found.select("conv_id", *NODE).join(chains, "conv_id").where("depth <= shared_to")
            .groupBy(*NODE).agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("n_leaves")))
    shared = nodes.where("n_convs > 1").select("conv_id", *NODE, saved.alias("saved"),
                                               F.floor(F.col("depth") / CHUNK).alias("chunk"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = shared.groupBy("conv_id", "chunk").agg(F.sum("saved").alias("saved")).select(
        "conv_id", "chunk", F.coalesce(F.sum("saved").over(before), F.lit(0)).alias("above"))
    within = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    owned = (shared.join(chunks, ["conv_id", "chunk"])
             .select(*NODE, (F.col("above") + F.coalesce(F.sum("saved").over(within), F.lit(0))).alias("above")))
    return sums.join(owned, NODE).select(*NODE, "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_tokens"))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are first put together in bounded runs; these are then hashed as a sorted
    stream, so no task holds all members of a node.
    """
    runs = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    return (runs.repartition(*NODE).sortWithinPartitions(*NODE, "run")
            .mapInPandas(hashed, "depth long, prefix_a long, prefix_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, branches: DataFrame, most: int) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``branches`` says which conversations share the
    first ``n_head`` turns (at most ``most``) of the conversation ``base_id`` in place of as many
    own ones; a base that is missing or too short gives what it has.

    Turns are ordered by number, nulls first, then by role and text, so repeated
    rows are turns of their own.  A null role or text counts as empty, and rows
    without a conversation are left out.  An empty table gives no rows.

    Returns ``conv_id`` (smallest member) and ``depth``, which name the node; ``parent_conv_id``;
    ``n_convs``, the conversations that begin with it; ``n_children``; ``n_leaves`` below it or itself;
    ``saved_tokens``, the characters in its subtree that sharing prefixes saves; and ``ends_sha256``
    of the ids of those that end here.
    """
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    order = ["conv_id", "turn", "role", "text", "row_number"]
    ordered = (turns.where("conv_id IS NOT NULL")
               .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
               .withColumn("row_number", F.monotonically_increasing_id())
               .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
               .select("conv_id", F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("turn_hash"),
                       F.length("text").cast("long").alias("n_chars")))
    branches = branches.select("conv_id", "base_id", "n_head")
    for bases in MULTIPLIERS:
        found = prefixes(ordered, branches, most, bases)
        nodes = trie_nodes(found)
        if nodes is not None:
            break
    else:
        raise ValueError("different prefixes have equal fingerprints under all multipliers")

    children = (nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), "parent_a", "parent_b").toDF(*NODE)
                .groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = materialize(nodes.join(children, NODE, "left").fillna(0, "n_children"), "trie-nodes")
    above = ["depth", "parent_a", "parent_b"]
    parents = (nodes.where("n_convs > 1").select(F.col("depth") + 1, "prefix_a", "prefix_b", "conv_id")
               .toDF(*above, "parent"))
    return (nodes.join(subtree_sums(found, nodes), NODE, "left").join(member_digests(found.where("ends")), NODE, "left")
            .join(parents, above, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"),
                    F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
