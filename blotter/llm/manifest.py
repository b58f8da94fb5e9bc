"""Merkle manifest of a dataset: a root hash, and for every row a proof that it belongs to it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of
a last tree.  A tree's leaves lie in aligned blocks.  Each block first hashes its
own subtree.  Then blocks exchange hashes like the wings of a butterfly: in every
round, aligned runs of blocks swap the hashes of the subtrees they have reached, and
each block works out their common ancestor for itself.  After as many rounds as
there are levels, every block holds the root and the upper part of its rows'
proofs, and nothing has to be passed down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.ordering import numbered
from blotter.session import materialize

DEFAULT_FANOUT = 2

#: A block has as many leaves as fit below this number, in a whole number of levels.
BLOCK_LEAVES = 4096

#: Stands for a node's own hash among its siblings in a proof.
SELF = "*"


def hashed_fields(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each as UTF-8 byte count, colon and value; ``-`` stands for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.replace(level, F.lit(SELF), own), 256))


def proof_siblings(proof: Column) -> Column:
    """Hashes of all siblings in a proof, from the leaf upwards, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit(""))


def _block_levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def _subtree(leaves: list[str], fanout: int, levels: int, alone: bool) -> list[list[str]]:
    """Hashes of every level of a block; a tree of one block ends as soon as one node is left."""
    tree = [leaves]
    while len(tree[-1]) > 1 if alone else len(tree) <= levels:
        below = tree[-1]
        tree.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest()
                     for i in range(0, len(below), fanout)])
    return tree


def exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Roots and upper proofs of all blocks.

    ``blocks`` has ``tree``, ``block`` (from 0 on), ``n_blocks`` and ``value``, the hash of the
    block's subtree.  Returns them with the tree's root as ``value`` and the proof from
    the block upwards as ``path``.  A block without a counterpart at its own place in
    a shorter subtree asks the last block there, which holds the same hash.
    """
    state = materialize(blocks.withColumn("path", F.array().cast("array<string>")), "manifest-blocks")
    most = state.agg(F.max("n_blocks")).first()[0] or 0
    stride = 1
    while stride < most:
        block, apart = F.col("block"), F.lit(stride)
        own = F.floor(block / apart) % fanout
        asked = (state.where(F.col("n_blocks") > stride)
                 .select("tree", "block", "n_blocks", "path", own.alias("own"),
                         F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot"))
                 .withColumn("first", (F.floor(block / (apart * fanout)) * fanout + F.col("slot")) * apart)
                 .where("first < n_blocks")
                 .withColumn("partner", F.least(F.col("first") + block % apart, F.col("n_blocks") - 1)))
        run = F.sort_array("run")
        reached = (
            asked.join(state.select("tree", F.col("block").alias("partner"), "value"), ["tree", "partner"])
            .groupBy("tree", "block")
            .agg(F.first("n_blocks").alias("n_blocks"), F.first("path").alias("path"), F.first("own").alias("own"),
                 F.collect_list(F.struct("slot", "value")).alias("run"))
            .select("tree", "block", "n_blocks", F.sha2(F.array_join(run["value"], ""), 256).alias("value"),
                    F.array_append("path", F.array_join(F.transform(run, lambda node: F.when(
                        node["slot"] == F.col("own"), SELF).otherwise(node["value"])), "")).alias("path")))
        done = state.where(F.col("n_blocks") <= stride)
        state = materialize(done.unionByName(reached.select(done.columns)), "manifest-blocks")
        stride *= fanout
    return state


def tree_blocks(leaves: DataFrame, fanout: int) -> DataFrame:
    """Every block of all trees with its tree's root (``value``) and upper proof (``path``).

    ``leaves`` has ``tree``, ``block``, ``number`` (from 0 on in each tree), ``group_rows`` and ``leaf``.
    """
    levels = _block_levels(fanout)

    def root(block: pa.Table) -> pa.Table:
        n_blocks = -(-block["group_rows"][0].as_py() // fanout ** levels)
        tree = _subtree(block.sort_by("number")["leaf"].to_pylist(), fanout, levels, n_blocks == 1)
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1],
                         "n_blocks": pa.array([n_blocks], pa.int64()), "value": tree[-1]})

    return exchange(leaves.select("tree", "number", "group_rows", "block", "leaf").groupBy("tree", "block")
                    .applyInArrow(root, "tree string, block long, n_blocks long, value string"), fanout)


def with_proofs(leaves: DataFrame, blocks: DataFrame, fanout: int, *carried: str) -> DataFrame:
    """``leaves`` with ``proof`` and the columns ``carried`` of their blocks.

    A proof has one text for each level: the hashes of the run of siblings, with ``*``
    in place of the own one.
    """
    levels = _block_levels(fanout)

    def siblings(nodes: list[str], i: int) -> str:
        first = i - i % fanout
        return "".join((*nodes[first:i], SELF, *nodes[i + 1:first + fanout]))

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        nodes = _subtree(block["leaf"].to_pylist(), fanout, levels, above["n_blocks"][0].as_py() == 1)
        proofs = [above["path"][0].as_py()]
        for below in reversed(nodes[:-1]):
            proofs = [[siblings(below, i), *proofs[i // fanout]] for i in range(len(below))]
        for name in carried:
            block = block.append_column(name, pa.array([above[name][0].as_py()] * len(block), pa.string()))
        return block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in leaves.dtypes), *(f"{name} string" for name in carried),
                        "proof array<string>"])
    return (leaves.groupBy("tree", "block")
            .cogroup(blocks.select("tree", "block", "n_blocks", "path", *carried).groupBy("tree", "block"))
            .applyInArrow(prove, schema))


def manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, keep: dict[str, Column],
             fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Every row's place in the manifest, with the columns ``keep`` names.

    Each value of ``group`` has a tree of its own, whose leaves are the hashes ``leaf`` in ascending
    ``order``; the trees' roots, in the order of their groups, make the last tree.  A
    single node is its own root.  Nulls come first in both orders, and rows of equal
    order are ordered by their hash, so repeated rows each have a place.

    Besides the kept columns the result has ``leaf``, ``subroot`` (root of the group's tree),
    ``root`` and ``proof``, which ``fold`` and ``proof_siblings`` read.  An empty table gives no rows.
    """
    inner = {f"_{i}": name for i, name in enumerate(keep)}
    hashed = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"), order.alias("order"),
        leaf.alias("leaf"), *[keep[name].alias(own) for own, name in inner.items()]), "manifest-leaves")
    block = F.floor(F.col("number") / fanout ** _block_levels(fanout))
    leaves = materialize(numbered(hashed, "tree", "order", "leaf").drop("order").withColumn("block", block),
                         "numbered-leaves")
    blocks = tree_blocks(leaves, fanout)

    roots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"),
                                             F.col("value").alias("leaf"))
    tops = materialize(numbered(roots, "tree", "member").withColumn("block", block), "manifest-groups")
    members = (with_proofs(tops, tree_blocks(tops, fanout), fanout, "value")
               .select(F.col("member").alias("tree"), F.col("value").alias("root"), F.col("proof").alias("above")))
    blocks = (blocks.withColumnRenamed("value", "subroot").join(members, "tree")
              .withColumn("path", F.concat("path", "above")))
    return with_proofs(leaves, blocks, fanout, "subroot", "root").select(
        *[F.col(own).alias(name) for own, name in inner.items()], "leaf", "subroot", "root", "proof")


def audit_documents(docs: DataFrame, now: dict[str, Column]) -> DataFrame:
    """Manifest of ``docs``, and whether each document still verifies with the values ``now``.

    ``now`` maps column names to what they hold at present.  A document's proof is folded
    with its present hash, so ``folded_root`` equals ``root`` exactly if nothing has changed.
    Returns one row per document; null values are hashed as such.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    proven = manifest(docs, F.col("lang"), F.col("doc_id"), hashed_fields(*map(F.col, columns)), {
        "doc_id": F.col("doc_id"), "found": hashed_fields(*[now.get(name, F.col(name)) for name in columns])})
    return (proven.withColumn("folded_root", fold(F.col("found"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
