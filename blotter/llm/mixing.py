"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its expected size to its
target.  A document is written as often as a Poisson draw with that mean says.
The draw inverts the distribution at a number hashed from the document, so a
recomputed task repeats its draws, and no document needs to know of another.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import packed, read_documents, uniform
from blotter.session import materialize


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """A first count and the cumulative probabilities from it on.

    Counts whose probability is lost in a double's precision are left out, so
    the list has about 20 times the square root of ``rate`` entries.
    """
    spread = 10 * math.sqrt(rate) + 20
    first = max(0, math.floor(rate - spread))
    steps, total = [], 0.0
    for count in range(first, math.ceil(rate + spread)):
        log_chance = count * math.log(rate) - rate - math.lgamma(count + 1) if rate > 0 else \
            (0.0 if count == 0 else -math.inf)
        total += math.exp(log_chance)
        steps.append(total)
        if total >= 1 - 2.0 ** -53:
            break
    return first, steps


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                total_bytes: float | None = None, seed: int = 0, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` repeated so that every source takes its share of the text, in random order.

    ``weights`` maps sources to relative target sizes; a source that it lacks
    gets none.  Without it all sources are to be equally large.  ``total_bytes``
    is the expected size of the result, by default that of ``docs``; a
    document's size is its UTF-8 bytes plus one.  Adds ``copy`` (1, 2, ...),
    replacing a column of that name.

    Rows without a source form a source of their own (weight key None).  Null
    texts are kept as they are.  Equal rows draw the same count.  An empty table
    gives an empty table.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1
    sizes = materialize(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes")),
                        "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = spark.createDataFrame([(source, float(weight)) for source, weight in weights.items()],
                                      f"given {dict(sizes.dtypes)['source']}, weight double")
        weighted = (sizes.join(given, sizes.source.eqNullSafe(given.given), "left")
                    .select("source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    sums = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    per_weight = (total_bytes or sums[0] or 0) / (sums[1] or 1)

    @F.pandas_udf("first long, steps array<double>")
    def steps(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(rate) for rate in rates], columns=["first", "steps"])

    rates = weighted.select("source", steps(F.col("weight") * per_weight / F.col("bytes")).alias("draw"))
    row = packed(docs)
    key = [F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`")]
    copies = F.col("draw.first") + F.size(F.filter("draw.steps", lambda step: step < F.col("chance")))
    drawn = (row.join(rates, F.col(f"row.`{source_col}`").eqNullSafe(F.col("source")))
             .withColumn("chance", uniform(*key, seed=seed))
             .withColumn("copies", copies).where("copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
             .withColumn("place", uniform(*key, F.col("copy"), seed=seed + 1)))
    mixed = drawn.repartition("place").sortWithinPartitions("place")
    return mixed.select(*[f"row.`{name}`" for name in docs.columns if name != "copy"], "copy")


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed so that every source has an equal share."""
    return mix_sources(read_documents(spark, tables_dir))
