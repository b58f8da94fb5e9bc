"""Similarity join of texts by the Jaccard similarity of their word n-grams.

1. Every text becomes a set of hashed n-grams and a MinHash sketch.  Texts with
   equal sets form a class, and only one member goes on.
2. Bands of MinHash values bring candidates together.  A band's texts are paired
   with one of them that a hash picks, a different one in each band, so a group
   of any size gives candidates in proportion to its size.
3. A candidate pair's MinHash values are compared a few at a time.  As soon as
   the posterior probability that the pair reaches the threshold is below a
   tolerance, it is dropped.  The surviving pairs gather texts into clusters.
4. Texts that share a band with a text of another cluster are compared with it in
   the same way, which joins clusters whose texts were unlike the band's pick.
5. Inside the clusters every pair is decided by its exact similarity, which also
   finds the links that no band had paired.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents
from blotter.llm.components import connected_components
from blotter.llm.wordhash import blocks, mix, word_hashes
from blotter.session import materialize

NGRAM = 5
THRESHOLD = 0.8

#: At a similarity of 0.8, 35 bands of 5 values miss a pair once in a million.
BANDS, ROWS = 35, 5
HASHES = BANDS * ROWS

#: Pairs are dropped when they reach the threshold with less than this probability.
TOLERANCE = 1e-4

#: MinHash values compared before each look at the posterior.
STEP = 25

#: Texts, and n-grams in them, of one side of a comparison task.  A larger cluster is
#: cut into parts, and every two parts meet in a task of their own.
PART_TEXTS = 1_000
PART_NGRAMS = 1_000_000

_FACTORS = np.random.default_rng(20_011).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_NUMBERS = np.arange(1, BANDS + 1, dtype=np.uint64)


def ngram_sets(texts: list[str | None], n: int = NGRAM):
    """Sorted distinct hashed n-grams of each text; a shorter text is one n-gram of all its words."""
    for _, _, run in blocks(texts):
        words, starts = word_hashes(run)
        grams = words[:max(0, len(words) - n + 1)].copy()
        for k in range(1, n):
            grams = mix(grams * np.uint64(31) + words[k:len(grams) + k])
        for first, end in zip(starts[:-1], starts[1:]):
            if end - first >= n:
                yield np.unique(grams[first:end - n + 1])
            elif end > first:
                whole = words[first]
                for word in words[first + 1:end]:
                    whole = mix(np.array([whole ^ word, word]))[0] ^ np.uint64(end - first)
                yield np.array([whole], dtype=np.uint64)
            else:
                yield words[:0]


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set of n-grams."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        np.minimum(lowest, (grams[None, start:start + 4096] * _FACTORS[:, None]).min(axis=1), out=lowest)
    return mix(lowest)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For 25, 50, ... compared values, the matches below which a pair is dropped.

    The similarity is taken as equally likely anywhere before the comparison.
    One in 256 values matches by chance, as only their lowest bytes are kept.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    log_match = np.log(similarity + (1 - similarity) / 256)
    log_other = np.log((1 - similarity) * 255 / 256)
    limits = []
    for seen in range(STEP, HASHES + 1, STEP):
        for matches in range(seen + 1):
            chance = matches * log_match + (seen - matches) * log_other
            chance = np.exp(chance - chance.max())
            if chance[similarity >= threshold].sum() >= tolerance * chance.sum():
                limits.append(matches)
                break
    return limits


def may_reach(one: np.ndarray, two: np.ndarray, limits: list[int]) -> np.ndarray:
    """Which pairs of sketches (rows of bytes) stay above every limit."""
    alive = np.arange(len(one))
    matches = np.zeros(len(one), dtype=np.int64)
    for step, limit in enumerate(limits):
        part = slice(step * STEP, (step + 1) * STEP)
        matches[alive] += (one[alive, part] == two[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= limit]
    result = np.zeros(len(one), dtype=bool)
    result[alive] = True
    return result


def tie_clusters(group: pd.DataFrame, threshold: float, limits: list[int]) -> pd.DataFrame:
    """Clusters that a pair of texts ties together, within one part of a band or between two.

    Every pair from different clusters is compared, but for those whose sizes
    alone rule the threshold out.  Returns each cluster that is tied to a smaller
    root with the smallest one that it is tied to here.
    """
    sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(-1, HASHES)
    sizes, part, roots = (group[name].to_numpy() for name in ("n_grams", "part", "root"))
    two_parts = group["low"].iloc[0] != group["high"].iloc[0]
    tied = roots.copy()
    for i in range(len(group) - 1):
        size, later = sizes[i], sizes[i + 1:]
        open_pairs = (tied[i + 1:] != tied[i]) & (
            np.minimum(later, size) >= threshold * np.maximum(later, size) - 1e-3)
        if two_parts:
            open_pairs &= part[i + 1:] != part[i]
        others = np.flatnonzero(open_pairs) + i + 1
        if len(others):
            own = np.broadcast_to(sketches[i], (len(others), HASHES))
            others = others[may_reach(own, sketches[others], limits)]
        if len(others):
            joined = np.isin(tied, np.append(tied[others], tied[i]))
            tied[joined] = tied[joined].min()
    return pd.DataFrame({"node": roots, "root": tied})[roots != tied].drop_duplicates()


def cluster_ties(keys: DataFrame, classes: DataFrame, stars: DataFrame, threshold: float,
                 limits: list[int]) -> DataFrame:
    """(node, root): clusters to be joined, from all pairs of texts in the bands of ``keys``.

    A band's texts are cut into parts that meet in tasks of their own.  A large
    cluster has parts to itself, and these do not meet each other.
    """
    texts = materialize(
        keys.join(stars.toDF("class_id", "root"), "class_id", "left")
        .select("band", "class_id", F.coalesce("root", "class_id").alias("root")), "crowded-bands")
    clusters = texts.groupBy("band", "root").agg(F.count(F.lit(1)).alias("texts"))
    large = F.col("texts") > PART_TEXTS
    mixed = (clusters.groupBy("band").agg(F.count(F.lit(1)).alias("clusters"),
                                          F.sum(F.when(large, 0).otherwise(F.col("texts"))).alias("rest"))
             .where("clusters > 1")
             .select("band", F.greatest(F.ceil(F.col("rest") / PART_TEXTS), F.lit(1)).alias("parts")))
    own_part = F.xxhash64("root", F.pmod(F.xxhash64("class_id"), F.ceil(F.col("texts") / PART_TEXTS)))
    placed = materialize(
        texts.join(clusters.join(mixed, "band"), ["band", "root"])
        .select("band", "class_id", "root",
                F.when(large, own_part).otherwise(F.pmod(F.xxhash64("root"), "parts")).alias("part")), "band-parts")
    parts = placed.groupBy("band", "part").agg(F.min("root").alias("first"), F.max("root").alias("last"))
    meetings = (parts.toDF("band", "low", "first", "last")
                .join(parts.toDF("band", "high", "other_first", "other_last"), "band")
                .where("low <= high AND least(first, other_first) != greatest(last, other_last)")
                .select("band", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("part")))
    return materialize(
        placed.join(meetings, ["band", "part"]).join(classes.select("class_id", "n_grams", "sketch"), "class_id")
        .groupBy("band", "low", "high")
        .applyInPandas(lambda group: tie_clusters(group, threshold, limits), "node long, root long"), "cluster-ties")


def compare_exactly(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one part of a cluster, or between two parts of it.

    Returns for each text the number of texts linked to it and the smallest id
    that it is connected with here.
    """
    sets = list(ngram_sets(group["text"].tolist()))
    sizes = np.array([len(grams) for grams in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns, owners = (np.cumsum(shared) - 1)[columns[shared[columns]]], owners[shared[columns]]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 4096):
        own = slice(*np.searchsorted(columns, [start, start + 4096]))
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), dtype=np.float32)
        has[owners[own], columns[own] - start] = 1
        common += has @ has.T
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-3
    np.fill_diagonal(linked, False)
    part = group["part"].to_numpy()
    if group["low"].iloc[0] != group["high"].iloc[0]:
        linked &= part[:, None] != part
    ids = group["id"].to_numpy()
    links = linked @ group["copies"].to_numpy()
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
    return pd.DataFrame({"id": ids, "links": links, "root": roots})


def similarity_join(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document with its links to documents of at least ``threshold`` similarity.

    Returns ``doc_id`` (a whole number); ``class_id``, the smallest id with the
    same set of n-grams; ``group_id``, the smallest id that can be reached over
    links; and ``n_links``, the number of linked documents, copies included.

    A text of fewer than five words is one n-gram of all its words.  Texts
    without words and rows without an id have no links and are their own group.
    Rows of one id and text count as copies of each other; an id must not have several texts.
    """
    limits = least_matches(threshold)

    @F.pandas_udf("digest binary, n_grams int, sketch binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for grams in ngram_sets(texts.tolist()):
            values = min_hashes(grams)
            bands = _BAND_NUMBERS
            for row in values.reshape(BANDS, ROWS).T:
                bands = mix(bands * np.uint64(31) + row)
            rows.append((hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), len(grams),
                         (values & np.uint64(255)).astype(np.uint8).tobytes(), bands.view(np.int64)))
        return pd.DataFrame(rows, columns=["digest", "n_grams", "sketch", "bands"])

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, two: pd.Series) -> pd.Series:
        sketches = [np.frombuffer(b"".join(side), dtype=np.uint8).reshape(-1, HASHES) for side in (one, two)]
        return pd.Series(may_reach(*sketches, limits))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.select("id", sign("text").alias("of")).select("id", "of.*"), "text-sketches")
    classes = materialize(
        signed.where("id IS NOT NULL AND n_grams > 0").groupBy("digest")
        .agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("n_grams").alias("n_grams"),
             F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "text-classes")

    keys = classes.select("class_id", F.explode("bands").alias("band"))
    centres = materialize(
        keys.groupBy("band").agg(F.min_by("class_id", F.xxhash64("class_id", "band")).alias("centre"),
                                 F.count(F.lit(1)).alias("texts"))
        .where("texts > 1"), "band-centres")
    pairs = keys.join(centres, "band").where("class_id != centre").select("class_id", "centre").distinct()
    sketches = classes.select("class_id", "sketch")
    survivors = (pairs.join(sketches, "class_id")
                 .join(sketches.toDF("centre", "centre_sketch"), "centre")
                 .where(similar("sketch", "centre_sketch")).select("class_id", "centre"))
    stars = connected_components(survivors)
    # In a band of two texts, the one pair has been compared already.
    crowded = keys.join(centres.where("texts > 2").select("band"), "band")
    stars = connected_components(stars.unionByName(cluster_ties(crowded, classes, stars, threshold, limits)))
    members = materialize(
        stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
        .join(classes.select(F.col("class_id").alias("node"), "copies", "n_grams"), "node"), "cluster-members")

    sizes = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / PART_TEXTS, F.sum("n_grams") / PART_NGRAMS)).alias("parts"))
    placed = (members.join(materialize(sizes, "cluster-parts"), "root")
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
              .withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.col("node").alias("id"), "copies", F.col("root").alias("cluster"), "part",
                      F.least("part", "meets").alias("low"), F.greatest("part", "meets").alias("high")))
    # A repeated row would bring its text back several times.
    member_texts = (texts.join(members.select(F.col("node").alias("id")), "id")
                    .groupBy("id").agg(F.min("text").alias("text")))
    compared = materialize(
        placed.join(member_texts, "id").groupBy("cluster", "low", "high")
        .applyInPandas(lambda group: compare_exactly(group, threshold), "id long, links long, root long"),
        "exact-links")
    links = compared.groupBy(F.col("id").alias("class_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select("id", "root")).toDF("class_id", "root")
    known = materialize(classes.select("digest", "class_id", "copies").join(links, "class_id", "left")
                        .join(groups, "class_id", "left"), "class-links")
    has_links = F.col("id").isNotNull() & (F.col("n_grams") > 0)
    return (signed.select("id", F.when(has_links, F.col("digest")).alias("digest"))
            .join(known, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("root", "class_id", "id").alias("group_id"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups and link counts of all documents."""
    return similarity_join(read_documents(spark, tables_dir))
