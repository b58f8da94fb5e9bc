"""Top matches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import pivot_search

SCHEMA = "vec_id long, embedding array<float>, pivot int, block string"


def table(spark, vectors, ids=None):
    return spark.createDataFrame([(i if ids is None else ids[i], vector, 1, "b") for i, vector in enumerate(vectors)], SCHEMA)


def all_scores(vectors, ids, k):
    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in vector] for i, vector in zip(ids, vectors)
             if i is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other)), i) for i, other in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(expected)


def found(docs, k=20):
    return sorted(map(tuple, pivot_search.top_matches(docs, F.col("vec_id") % 20 == 0, k, 64).collect()))


@pytest.mark.parametrize("ring, block, at_once", [(4096, 1024, 16), (50, 7, 2)])
@pytest.mark.parametrize("size", [1, 1e4])
def test_matches_equal_all_scores(spark, monkeypatch, ring, block, at_once, size):
    for name, value in (("RING", ring), ("BLOCK", block), ("RINGS_AT_ONCE", at_once)):
        monkeypatch.setattr(pivot_search, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = [(size * (centres[rng.integers(6)] + rng.normal(size=8) / 4)).tolist() for _ in range(900)]
    vectors += [vectors[0]] * 60 + [[], [0.0] * 8, [1.0], None, [1.0, None], [float("nan")] * 8, [float("inf")]]
    ids = rng.permutation(len(vectors)).tolist()
    ids[7] = None
    assert found(table(spark, vectors, ids)) == all_scores(vectors, ids, 20)


def test_few_rows_and_repeated_ones(spark):
    assert found(table(spark, [])) == []
    assert found(table(spark, [[1.0]])) == []
    assert found(table(spark, [[1.0], [2.0], [3.0]], [0, 5, 5])) == [(0, 1, 5, 64 * 192), (0, 2, 5, 64 * 128)]
    assert found(table(spark, [[1.0], [1.0], [3.0]], [0, 0, 5])) == [(0, 1, 5, 64 * 192)]
