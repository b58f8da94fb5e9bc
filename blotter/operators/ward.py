"""Ward hierarchical clustering of entities (cities) by their share vectors.

Ward linkage is reducible, so merging every mutual-nearest-neighbour pair
in a round yields the same tree as merging one closest pair at a time.
Each round is a few small Spark steps over the current groups (one row per
group): parts of the groups meet in pandas tasks that find every group's
Ward-nearest other group, and groups that name each other merge in a grouped
aggregate.  No pair of groups is ever emitted as a row.  The group table is
written to the checkpoint folder every round, which keeps each round's plan
short.  The last few groups are merged by one task, whose work is bounded: rounds
over them would cost more to start than to run.

A group goes by its smallest member.  Of two merged groups the one with the
greater name gives it up, and nothing else ever bears that name again, so it
also identifies the merge.  Flat groups follow from these links alone: every
entity points to the group that took its name, and pointer jumping finds where
the applied merges end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import kernels
from blotter.operators.ranking import rank_rows
from blotter.session import checkpoint_dir, materialize, single_threaded_workers

# Groups of one side of a nearest-neighbour task.
PART_GROUPS = 500
# Groups that one task merges to the end.
LAST_GROUPS = 100

MERGES = "left array<string>, right array<string>, size int, height double, last array<string>"


def entity_vectors(shares: DataFrame, entity: str, dim: str, value: str) -> DataFrame:
    """One row per entity: its value vector over the dimension values in sorted order."""
    ordered = shares.groupBy(entity).agg(
        F.array_sort(F.collect_list(F.struct(F.col(dim).alias("d"), F.col(value).alias("v")))).alias("_cells"))
    return ordered.select(F.col(entity).alias("id"), F.transform("_cells", lambda c: c["v"]).alias("vector"))


def nearest_groups(groups: DataFrame, parts: int) -> DataFrame:
    """(id, nn, height): every group's Ward-nearest other group.

    The groups are dealt into ``parts``; every two parts meet in a task of their
    own, which keeps one candidate per group.
    """
    def nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        def columns(of: pd.DataFrame):
            return of["id"].tolist(), of["size"].to_numpy(dtype=float), np.vstack(of["vector"].to_list()).astype(float)

        sides = [columns(of) for _, of in pdf.groupby("part")]
        if pdf["low"].iloc[0] == pdf["high"].iloc[0]:
            rows = kernels.ward_nearest(*sides[0], *sides[0])
        elif len(sides) == 2:
            rows = kernels.ward_nearest(*sides[0], *sides[1]) + kernels.ward_nearest(*sides[1], *sides[0])
        else:
            rows = []
        return pd.DataFrame(rows, columns=["id", "nn", "height"])

    meetings = (groups.select("id", "size", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
                .withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
                .withColumn("low", F.least("part", "meets")).withColumn("high", F.greatest("part", "meets"))
                .drop("meets"))
    found = meetings.groupBy("low", "high").applyInPandas(nearest, "id string, nn string, height double")
    first = F.min(F.struct("height", F.least("id", "nn").alias("one"), F.greatest("id", "nn").alias("two"), "nn"))
    return found.groupBy("id").agg(first.alias("best")).select("id", "best.nn", "best.height")


def merge_round(groups: DataFrame, nearest: DataFrame) -> DataFrame:
    """The groups after all that are each other's nearest have merged; ``left`` is null for the others.

    ``height`` is that of a group's last merge.  ``last`` is the greatest pair of
    names among its merges at that height: equal heights merge in the order of
    names, and no merge comes before those that made its parts.
    """
    sides = groups.join(nearest.withColumnRenamed("height", "apart"), "id").groupBy(
        F.least("id", "nn").alias("one"), F.greatest("id", "nn").alias("two")).agg(
        F.min("apart").alias("apart"), F.array_sort(F.collect_list(F.struct(
            "id", "members", "size", "vector", "height", "last"))).alias("side"))
    a, b = F.col("side")[0], F.col("side")[1]
    size = a["size"] + b["size"]
    height = F.greatest("apart", a["height"], b["height"])
    names = F.array("one", "two")
    merged = F.struct(
        F.col("one").alias("id"), F.array_sort(F.concat(a["members"], b["members"])).alias("members"),
        size.alias("size"),
        F.zip_with(a["vector"], b["vector"], lambda x, y: (x * a["size"] + y * b["size"]) / size).alias("vector"),
        height.alias("height"),
        F.array_max(F.array(names, *[F.when(side["height"] == height, side["last"]) for side in (a, b)])).alias("last"),
        a["members"].alias("left"), b["members"].alias("right"))
    no_parts = F.lit(None).cast("array<string>")
    kept = F.struct(*[a[name].alias(name) for name in ("id", "members", "size", "vector", "height", "last")],
                    no_parts.alias("left"), no_parts.alias("right"))
    return sides.select(F.when(F.size("side") == 2, merged).otherwise(kept).alias("group")).select("group.*")


def merge_last(groups: pd.DataFrame) -> pd.DataFrame:
    """The merges of the last groups."""
    merges = kernels.ward_merges(groups.sort_values("id").to_dict("records"))
    return pd.DataFrame(merges, columns=["left", "right", "size", "height", "last"])


def ward_linkage(vectors: DataFrame) -> DataFrame:
    """Merge sequence (step, left, right, height, size) of Ward linkage over ``vectors``.

    ``vectors`` has one row per entity: id (its name) and vector.  ``left`` and
    ``right`` list the members of the merged groups.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    single_threaded_workers(spark)
    groups = materialize(vectors.select(
        "id", F.array("id").alias("members"), F.lit(1).alias("size"), "vector", F.lit(0.0).alias("height"),
        F.lit(None).cast("array<string>").alias("last"), *[F.lit(None).cast("array<string>").alias(side)
                                                           for side in ("left", "right")]), "ward-groups")
    rounds = []
    while (n := groups.count()) > LAST_GROUPS:
        groups = materialize(merge_round(groups, nearest_groups(groups, -(-n // PART_GROUPS))), "ward-groups")
        rounds.append(groups.where(F.col("left").isNotNull()).select("left", "right", "size", "height", "last"))
    last = groups.drop("left", "right").groupBy().applyInPandas(merge_last, MERGES)
    merges = materialize(reduce(DataFrame.unionByName, [*rounds, last]), "ward-merges")
    name = F.col("right")[0].alias("name")
    steps = rank_rows(merges.select(name, "height", "last", "size"), [F.col("height"), F.col("last"), F.col("size")],
                      "step").select("name", "step")
    return merges.select(name, "left", "right", "height", "size").join(steps, "name").select(
        "step", "left", "right", "height", "size")


def group_names(entities: DataFrame, links: DataFrame) -> DataFrame:
    """(id, name): the smallest member of every entity's group, following ``links`` (id, name) to their ends."""
    named = materialize(entities.select("id").join(links, "id", "left")
                        .select("id", F.coalesce("name", "id").alias("name")), "ward-names")
    while True:
        ahead = named.select(F.col("id").alias("name"), F.col("name").alias("next"))
        jumped = materialize(named.join(ahead, "name").select("id", F.col("next").alias("name"),
                                                              (F.col("next") != F.col("name")).alias("moved")), "ward-names")
        if jumped.where("moved").isEmpty():
            return jumped.select("id", "name")
        named = jumped.select("id", "name")


def cut(linkage: DataFrame, entities: DataFrame, applied: Column) -> DataFrame:
    """Groups formed by the merges selected by ``applied``; one row per entity."""
    links = linkage.where(applied).select(F.col("right")[0].alias("id"), F.col("left")[0].alias("name"))
    named = group_names(entities, links)
    sizes = named.groupBy("name").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    numbered = rank_rows(sizes, [F.desc("group_size"), F.asc("name")], "place")
    return named.join(numbered, "name").select(F.col("id").alias("city"), (F.col("place") - 1).alias("cluster"),
                                               "group_size")


def cut_into(linkage: DataFrame, entities: DataFrame, n_groups: int) -> DataFrame:
    """Groups left after the first n - n_groups merges."""
    n = entities.count()
    return cut(linkage, entities, F.col("step") <= F.lit(max(n - n_groups, 0)))


def cut_at_fraction(linkage: DataFrame, entities: DataFrame, fraction: float = 0.6) -> DataFrame:
    """Groups formed by merges strictly below ``fraction`` x the largest merge height."""
    top = linkage.agg(F.max("height")).first()[0]
    threshold = fraction * top if top is not None else 0.0
    grouped = cut(linkage, entities, F.col("height") < F.lit(threshold))
    total = grouped.select("cluster").distinct().count()
    return grouped.withColumn("groups", F.lit(total).cast("int"))
