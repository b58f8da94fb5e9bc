"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def _lowest(links: DataFrame, name: str) -> DataFrame:
    """Smallest neighbour of every node, written so that a later join can split busy nodes."""
    return materialize(links.groupBy("node").agg(F.min("other").alias("lowest")), name)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component, for every node but the roots.

    ``edges`` has two columns of ids.  Every round first ties each node's larger
    neighbours to its smallest one and then its smaller neighbours likewise; a
    component ends as a star around its smallest node after a number of rounds
    that grows with the logarithm of its size.  All rounds are joins and grouped
    minima, and every round's edges are written, so nothing is lost with an
    executor.
    """
    one, two = edges.columns
    links = materialize(edges.where(F.col(one) != F.col(two)).select(
        F.greatest(one, two).alias("node"), F.least(one, two).alias("other")).distinct(), "edges")
    state = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.withColumnRenamed("other", "root")
        state = digest
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = materialize(
            both.join(_lowest(both, "lowest-of-all"), "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other")).distinct(),
            "edges-to-lowest")
        tied = larger.join(_lowest(larger, "lowest-of-lower"), "node")
        links = materialize(
            tied.select("node", F.col("lowest").alias("other"))
            .unionByName(tied.where("other != lowest")
                         .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
            .distinct(), "edges")
