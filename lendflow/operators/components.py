"""Connected components of an id graph, computed with DataFrame joins.

Links come from shared attributes (an account, an e-mail). A group of ids
sharing one value is turned into a star - every id linked to the group's
smallest id - instead of all pairs, so a value shared by a million ids gives
a million links, not a trillion.

Components are found by alternating two steps that rewire links towards small
ids: the large-star step links every larger neighbour of a node to the node's
smallest neighbour, the small-star step does the same for the node itself and
its smaller neighbours. Links end as one star per component. The number of
rounds grows with the logarithm of a component's size, also for long chains,
and there is no limit on it. Each round's links are checkpointed to the shared
checkpoint folder, which keeps plans small and lets a lost executor recompute
one round instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.sources.parquet import cut_lineage


def star_links(df: DataFrame, node: str, attribute: Column) -> DataFrame:
    """Links ``(src, dst)`` from each node to the smallest node sharing its attribute value.

    NULL attribute values link nothing.
    """
    pairs = df.select(F.col(node).alias("src"), attribute.alias("__value")).filter(F.col("__value").isNotNull()).distinct()
    roots = pairs.groupBy("__value").agg(F.min("src").alias("dst"))
    return pairs.join(roots, "__value").filter(F.col("src") != F.col("dst")).select("src", "dst")


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node linked to the smallest of the node and its neighbours; links may repeat."""
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = links.select(F.inline(ways))
    smallest = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("root"))
    return both.join(smallest, "src").filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them; links may repeat."""
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("root"))
    moved = F.array(F.struct("src", F.col("root").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("root").alias("dst")))
    return down.join(smallest, "src").select(F.inline(moved)).filter(F.col("src") != F.col("dst"))


def _are_stars(links: DataFrame) -> bool:
    """True when every node with a link to a smaller one has no other link."""
    ends = links.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("down")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("down")))))
    return ends.groupBy("id").agg(F.max("down").alias("down"), F.count("*").alias("links")).filter("down = 1 AND links > 1").isEmpty()


def connected_components(nodes: DataFrame, links: Iterable[DataFrame]) -> DataFrame:
    """``(id, component)`` for every node; ``component`` is the smallest id in its component.

    ``nodes`` has one column ``id``; each links frame has ``src`` and ``dst``.
    Links from a node to itself or with a NULL end join nothing.
    """
    given = reduce(DataFrame.unionByName, [x.select("src", "dst") for x in links]).filter(F.col("src") != F.col("dst"))
    stars = cut_lineage(given.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _are_stars(stars):
        stars = cut_lineage(_small_star(_large_star(stars)).distinct())
    roots = stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return nodes.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
