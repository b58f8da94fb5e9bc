"""Merkle manifest against a plain hash tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves, fanout):
    """Root, and every leaf's siblings with ``*`` for its own hash, level by level."""
    proofs, level, places = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for proof, i in zip(proofs, places):
            first = i - i % fanout
            proof.append("".join("*" if k == i else level[k] for k in range(first, min(first + fanout, len(level)))))
        level = [digest("".join(level[i:i + fanout])) for i in range(0, len(level), fanout)]
        places = [i // fanout for i in places]
    return level[0], proofs


@pytest.mark.parametrize("fanout, block_leaves", [(2, 4), (2, 4096), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block_leaves):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block_leaves)
    rng = random.Random(1)
    langs = ["en"] * 61 + ["de"] * 5 + [None] * 17 + ["é", "", "zz", "zz"] + ["a" + str(i) for i in range(9)]
    rows = [(i, lang, rng.choice([None, "", "text é🙂", "x" * 50_000, "same"]), rng.choice([None, 3])) for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (None, "en", "no id", 1), (None, "en", "no id either", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree int")
    hashes = manifest.hashed_fields(F.col("doc_id"), F.col("lang"), F.col("tree"), F.col("text"))
    found = manifest.manifest(docs, F.col("lang"), F.col("doc_id"), hashes, {"doc_id": F.col("doc_id")}, fanout)
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    leaf = {row: digest("".join(map(field, (row[0], row[1], row[3], row[2])))) for row in rows}
    groups = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in groups:
        own = sorted((row for row in rows if row[1] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf[row]))
        trees[lang] = own, *plain_tree([leaf[row] for row in own], fanout)
    root, above = plain_tree([trees[lang][1] for lang in groups], fanout)
    expected = [(leaf[row], trees[lang][1], root, proof + path) for lang, path in zip(groups, above)
                for row, proof in zip(trees[lang][0], trees[lang][2])]
    assert sorted((row.leaf, row.subroot, row.root, row.proof) for row in found) == sorted(expected)
    assert {row.folded for row in found} == {root}


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    columns = F.col("lang"), F.col("doc_id"), manifest.hashed_fields(F.col("doc_id")), {"id": F.col("doc_id")}
    (row,) = manifest.manifest(docs, *columns).collect()
    assert (row.id, row.leaf, row.subroot, row.root, row.proof) == (1, *[digest("1:1")] * 3, [])
    assert manifest.manifest(docs.limit(0), *columns).count() == 0


def test_altered_documents_do_not_verify(spark):
    rows = [(i, f"s{i % 3}", "en" if i % 4 else None, None if i % 5 == 0 else 4, "text") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    changed = F.col("n_chars") + (F.col("doc_id") % 7 == 0).cast("int")
    for row in manifest.audit_documents(docs, {"n_chars": changed}).collect():
        altered = row.doc_id % 7 == 0 and row.doc_id % 5 != 0
        assert row.verified is not altered
        assert (row.folded_root == row.root) is not altered
