"""Pairs of similar word sets, found without comparing all pairs.

Words are ordered from rare to frequent. Two sets that share enough words must
share some among the first of them, so only those become join keys. Keys are
groups of three words rather than single ones: a surname that a tenth of all
people bear still makes many different groups, and none of them gathers all its
bearers. Sets of more than ``GROUPED_WORDS`` words would have too many groups
and are joined on single words, which are rare in so long sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import broadcast_if_small

GROUPED_WORDS = 12


def _least_shared(size: Column, least: float) -> Column:
    """Words that a set of this size shares at least with any similar set."""
    return F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int")


def _groups_of_three(words: Column) -> Column:
    """All groups of up to three words, in order: triples, or the whole array if it is shorter."""
    size = F.size(words)

    def after(i: Column) -> Column:
        return F.slice(words, i + 1, size)

    triples = F.flatten(F.transform(words, lambda x, i: F.flatten(F.transform(
        after(i + 1), lambda y, j: F.transform(F.slice(words, i + j + 3, size), lambda z: F.array(x, y, z))
    ))))
    return F.when(size >= 3, triples).otherwise(F.array(words))


def join_keys(sets: DataFrame, least: float) -> DataFrame:
    """``sets`` with a ``key`` per row, so that similar sets share one; ``words`` must be in the common order."""
    size, words = F.size("words"), F.col("words")
    shared = _least_shared(size, least)
    few = F.transform(_groups_of_three(F.slice(words, 1, size - shared + F.least(F.lit(3), shared))), lambda g: F.xxhash64(g))
    single = F.transform(F.slice(words, 1, size - shared + 1), lambda w: F.xxhash64(F.lit("single"), w))
    none = F.array().cast("array<bigint>")
    keys = F.concat(
        F.when(size * F.lit(least) <= GROUPED_WORDS, few).otherwise(none), F.when(size > GROUPED_WORDS, single).otherwise(none)
    )
    return sets.withColumn("key", F.explode(F.array_distinct(keys)))


def order_by_rarity(sets: DataFrame, counted: DataFrame) -> DataFrame:
    """``(name, words)`` with each set's words from rare to frequent, by their number in ``counted``."""
    counts = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    exploded = sets.select("name", F.explode("words").alias("word")).join(broadcast_if_small(counts), "word")
    ordered = exploded.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("w"))
    return ordered.select("name", F.col("w.word").alias("words"))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``(left, right, similarity)`` for all pairs with a similarity of ``least`` or more.

    Both sides have distinct ``name`` and an array of distinct ``words``.
    Similarity is the number of shared words divided by that of words in both
    together. Empty sets match nothing. ``least`` must be over two thirds, so
    that sets of three words or more share three.
    """
    if not 2 / 3 < least <= 1:
        raise ValueError(f"least similarity {least} is not over 2/3")
    both = left.select("words").unionByName(right.select("words"))
    sides = [join_keys(order_by_rarity(side, both), least).select(F.col("name").alias(name), F.col("words").alias(f"{name}_words"), "key")
             for side, name in ((left, "left"), (right, "right"))]
    sizes = [F.size("left_words"), F.size("right_words")]
    fits = F.least(*sizes) >= F.greatest(*sizes) * F.lit(least) - F.lit(1e-9)
    shared = F.size(F.array_intersect("left_words", "right_words"))
    pairs = sides[0].join(sides[1], "key").filter(fits).withColumn("shared", shared)
    similarity = F.col("shared") / (sizes[0] + sizes[1] - F.col("shared"))
    return pairs.select("left", "right", similarity.alias("similarity")).filter(F.col("similarity") >= least).distinct()
