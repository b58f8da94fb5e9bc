"""Quality rules combined by weak supervision.

Each rule looks at one statistic of a text and votes good, junk, or abstains.
Nobody says how far a rule can be trusted: expectation-maximisation estimates,
from how the votes fall together over all documents, how often each rule votes
what about good and about junk text.  A document's posterior probability of
being good then weighs all its votes, instead of asking it to pass every rule.

Everything that touches documents is made of built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, set_aside
from blotter.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

GOOD, ABSTAIN, JUNK = 1, 0, -1

#: Votes a class is taken to have cast before any is counted, per kind of vote.
PRIOR_VOTES = 1.0

#: Good texts without any junk vote that are taken as seen beforehand, as a multiple of
#: all documents.  Votes alone can't tell a kind of junk that one rule finds from good
#: text on which this rule errs; this decides for the rule unless other votes speak against it.
TRUST = 1.0


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, and counts of what the text holds.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_capitals``; ``n_lines`` (with a word); ``n_dup_lines``
    (those equal to an earlier line); ``n_repeat_words`` (words in windows of
    three words found twice or more).  Null counts as empty.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col and name not in STATISTICS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*others, text.alias("_text"),
                        F.array_remove(F.split(text, WHITE_SPACE), "").alias("_words"))
    # A window's number has the hash of its words above its position, which takes as
    # many bits as the number of words has; sorting brings equal windows together.
    below = F.expr("shiftleft(1L, length(bin(size(_words)))) - 1")
    window = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        .bitwiseAND(F.bitwise_not(F.col("_below"))).bitwiseOR(i.cast("long"))))
    windows = (split.withColumn("_below", below)
               .withColumn("_windows", F.sort_array(F.coalesce(window, F.array().cast("array<bigint>")))))

    def same(one: Column, other: Column) -> Column:
        return one.bitwiseXOR(other).bitwiseAND(F.bitwise_not(F.col("_below"))) == 0

    repeated = F.filter("_windows", lambda x, k: same(x, F.get("_windows", k - 1))
                        | same(x, F.get("_windows", k + 1)))
    places = windows.withColumn("_places", F.sort_array(
        F.transform(repeated, lambda x: x.bitwiseAND(F.col("_below")))))
    covered = F.aggregate(
        F.transform("_places", lambda place, k: F.least(
            F.lit(3).cast("long"), place - F.coalesce(F.get("_places", k - 1), F.lit(-3).cast("long")))),
        F.lit(0).cast("long"), lambda total, new: total + new)
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return places.withColumn("_lines", lines).select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
              "n_repeat_words")


def _by_share(part: str, whole: str, good_below: float, junk_from: float) -> Column:
    share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return F.when(share >= junk_from, JUNK).when(share < good_below, GOOD).otherwise(ABSTAIN)


def quality_votes() -> dict[str, Column]:
    """The rules, as expressions over ``text_statistics``."""
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    repeats = _by_share("n_repeat_words", "n_words", 0.2, 0.5)
    lines = _by_share("n_dup_lines", "n_lines", 0.3, 0.5)
    return {
        "few_symbols": _by_share("n_symbols", "n_words", 0.02, 0.1),
        "few_capitals": _by_share("n_capitals", "word_chars", 0.1, 0.3),
        "few_repeats": F.when((repeats == JUNK) | (lines == JUNK), JUNK)
        .when((repeats == GOOD) & (lines == GOOD), GOOD).otherwise(ABSTAIN),
        "usual_word_length": F.when(length.between(3, 10), GOOD).when(length.between(2, 15), ABSTAIN)
        .otherwise(JUNK),
        "enough_words": F.when(F.col("n_words") >= 50, GOOD).when(F.col("n_words") < 5, JUNK)
        .otherwise(ABSTAIN),
    }


def estimate_quality(patterns: dict[tuple[int, ...], int], rounds: int = 500) -> dict[tuple[int, ...], float]:
    """Probability of being good for every combination of votes, given how often each occurs.

    Expectation-maximisation for one class of good text and one class of junk per
    rule, since junk of one kind says nothing about another rule's votes.  Within
    a class the rules vote independently, each with its own rates of good, junk
    and abstaining; the rates in the good class are the rules' accuracies there.
    The start, which gives the classes their meaning, takes texts for the kind of
    junk that a rule votes for, and the others for good.
    """
    rules = range(len(next(iter(patterns), ())))
    shares = {}
    for votes in patterns:
        kinds = [0.9 if votes[rule] == JUNK else 0.01 for rule in rules]
        shares[votes] = _parts([0.1 if JUNK in votes else 0.9, *kinds])
    for _ in range(rounds):
        sizes, rates = [], []
        for k in range(len(rules) + 1):
            own = {votes: n * shares[votes][k] for votes, n in patterns.items()}
            sizes.append(sum(own.values()) + PRIOR_VOTES)
            rates.append([{vote: (PRIOR_VOTES + sum(n for votes, n in own.items() if votes[rule] == vote))
                           / (sizes[-1] + 2 * PRIOR_VOTES) for vote in (GOOD, ABSTAIN, JUNK)}
                          for rule in rules])
        for rate in rates[0]:
            junk = rate[JUNK] / (1 + TRUST * sum(patterns.values()) / sizes[0])
            others = (1 - junk) / (1 - rate[JUNK])
            rate.update({GOOD: rate[GOOD] * others, ABSTAIN: rate[ABSTAIN] * others, JUNK: junk})
        before, shares = shares, {votes: _parts([
            size * math.prod(rate[rule][votes[rule]] for rule in rules) for size, rate in zip(sizes, rates)])
            for votes in patterns}
        if all(abs(shares[votes][0] - before[votes][0]) < 1e-9 for votes in patterns):
            break
    return {votes: share[0] for votes, share in shares.items()}


def _parts(values: list[float]) -> list[float]:
    return [value / sum(values) for value in values]


def judge_quality(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """The result of ``text_statistics`` with ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the text is good, ``kept``
    whether it is at least one half and the text also passes the two base rules
    (at least ``min_words`` words, at most ``max_repeat_percent`` of them in
    repeated windows).  A null or empty text fails; equal texts are judged alike.
    """
    docs, names = set_aside(docs)
    statistics = materialize(text_statistics(docs, text_col), "text-statistics")
    votes = quality_votes()
    counted = (statistics.select(*[vote.alias(name) for name, vote in votes.items()])
               .groupBy(*votes).count().collect())
    quality = estimate_quality({tuple(row)[:-1]: row["count"] for row in counted})
    table, code = [0.0] * 3 ** len(votes), F.lit(0)
    for pattern, good in quality.items():
        table[sum((vote + 1) * 3 ** i for i, vote in enumerate(reversed(pattern)))] = good
    for vote in votes.values():
        code = code * 3 + vote + 1
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (statistics.withColumn("base_failed", failed)
            .withColumn("quality", F.element_at(F.lit(table), code + 1))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).withColumnsRenamed(names))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, posterior quality and verdict of every document."""
    return judge_quality(read_documents(spark, tables_dir).select("doc_id", "text"))
