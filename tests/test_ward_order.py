"""Ward merges come in the order of one-at-a-time merging, also where heights tie."""

from __future__ import annotations

import math

import pytest

from blotter.operators import ward


def one_at_a_time(vectors):
    """(left, right, size) merges; ties go to the pair with the smallest first members."""
    groups = {(name,): tuple(vector) for name, vector in vectors.items()}
    merges = []
    while len(groups) > 1:
        _, left, right = min(
            (round(math.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * math.dist(groups[a], groups[b]), 12), a, b)
            for a in groups for b in groups if a[0] < b[0])
        merged = tuple((x * len(left) + y * len(right)) / (len(left) + len(right))
                       for x, y in zip(groups.pop(left), groups.pop(right)))
        groups[tuple(sorted(left + right))] = merged
        merges.append((list(left), list(right), len(left) + len(right)))
    return merges


@pytest.mark.parametrize("part_groups, last_groups", [(3, 1), (100, 4), (100, 100)])
@pytest.mark.parametrize("vectors", [
    {"d": [0, 1], "a": [0, 1], "c": [1, 0], "b": [1, 0], "e": [1, 0], "f": [3, 4], "g": [9, 9], "h": [9, 9]},
    {"b": [0.75, 0.25], "a": [0.25, 0.75], "c": [0.75, 0.25], "d": [0.25, 0.75], "e": [0.5, 0.5]},
])
def test_merge_order_with_ties(spark, monkeypatch, vectors, part_groups, last_groups):
    monkeypatch.setattr(ward, "PART_GROUPS", part_groups)
    monkeypatch.setattr(ward, "LAST_GROUPS", last_groups)
    frame = spark.createDataFrame([(name, [float(x) for x in vector]) for name, vector in vectors.items()],
                                  "id string, vector array<double>")
    found = sorted(ward.ward_linkage(frame).collect(), key=lambda row: row.step)
    assert [row.step for row in found] == list(range(1, len(vectors)))
    assert [(row.left, row.right, row["size"]) for row in found] == one_at_a_time(vectors)


@pytest.mark.parametrize("names", [[], ["a"]])
def test_nothing_to_merge(spark, names):
    frame = spark.createDataFrame([(name, [0.5]) for name in names], "id string, vector array<double>")
    assert ward.ward_linkage(frame).count() == 0


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.6, 1.1])
def test_cut_by_height(spark, fraction):
    vectors = {name: [float(x)] for name, x in zip("hgfedcba", [0, 1, 2, 10, 11, 30, 31, 32])}
    frame = spark.createDataFrame(list(vectors.items()), "id string, vector array<double>")
    linkage = ward.ward_linkage(frame)
    merges = sorted(linkage.collect(), key=lambda row: row.step)
    groups = {name: [name] for name in vectors}
    for merge in merges:
        if merge.height < fraction * merges[-1].height:
            groups |= dict.fromkeys(merge.left + merge.right, sorted(merge.left + merge.right))
    ranked = sorted({tuple(group) for group in groups.values()}, key=lambda group: (-len(group), group))
    expected = {name: (ranked.index(tuple(group)), len(group), len(ranked)) for name, group in groups.items()}
    found = ward.cut_at_fraction(linkage, frame, fraction).collect()
    assert {row.city: (row.cluster, row.group_size, row.groups) for row in found} == expected
