"""Joins against lookup tables and joins on keys that may be hot.

A lookup side is broadcast when a bounded count proves it has at most
``max_broadcast_rows`` rows; otherwise the join is left to Spark's shuffle
join (sort-merge, re-planned by adaptive execution). The check reads at most
``max_broadcast_rows + 1`` rows of the lookup, so it stays cheap even when the
lookup turns out to be large.

:func:`join_splitting_hot_keys` handles a fact table where a few keys hold a
large share of the rows: those keys are found from per-key counts and joined
apart from the rest, by broadcast or over salted buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups broadcast to every executor hold at most this many rows. Lookup
# rows here are a code and a name, so this bounds the broadcast to tens of MB.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a bounded count proves it small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a lookup table.

    With ``how='left'`` unmatched fact rows keep NULL lookup columns, NULL
    keys never match, and a key listed twice in the lookup doubles its rows.
    """
    return fact.join(broadcast_if_small(lookup, max_broadcast_rows), on, how)


def hot_keys(counts: DataFrame, key: str, n: str = "n", min_share: float = 0.01) -> DataFrame:
    """Keys of ``counts`` (one row per key) holding at least ``min_share`` of all rows.

    At most ``1 / min_share`` keys can pass, so the result is small by
    construction. The total is a scalar subquery over the same counts.
    """
    total = counts.select(F.sum(n)).scalar()
    return counts.filter(F.col(n) >= F.lit(min_share) * total).select(key)


def join_splitting_hot_keys(
    fact: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "left",
    min_share: float = 0.01,
    other_has_unique_keys: bool = False,
    salts: int = 16,
) -> DataFrame:
    """Equi-join on ``key`` where a few keys may hold a large share of ``fact``.

    Keys with at least ``min_share`` of the fact rows (at most ``1 / min_share``
    keys) are split off. When ``other`` has one row per key, their rows of
    ``other`` are at most ``1 / min_share`` and are broadcast, so the hot fact
    rows never move. Otherwise the hot fact rows are spread over ``salts``
    buckets by a hash of the row, and the hot rows of ``other`` are copied to
    every bucket, so no single task receives a whole hot key. All other keys
    go through a plain shuffle join. Same result as
    ``fact.join(other, key, how)`` for inner and left joins.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    hot = F.broadcast(hot_keys(counts, key, "__n", min_share))
    hot_fact = fact.join(hot, key, "left_semi")
    cold_fact = fact.join(hot, key, "left_anti")
    hot_other = other.join(hot, key, "left_semi")
    if other_has_unique_keys:
        hot_joined = hot_fact.join(F.broadcast(hot_other), key, how)
    else:
        salt = "__salt"
        spread = hot_fact.withColumn(salt, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), F.lit(salts)))
        copied = hot_other.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
        hot_joined = spread.join(copied, [key, salt], how).drop(salt)
    return hot_joined.unionByName(cold_fact.join(other, key, how))
