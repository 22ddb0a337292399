"""Groups documents whose SimHash fingerprints differ in few bits, with BK-trees.

Fingerprints are cut into segments. Two of them that differ in at most
``RADIUS`` bits agree in all but that many segments, so fingerprints are dealt
to shards by every choice of segments that they may agree in. Each shard holds
BK-trees: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges within the radius of the distance it measured.

Segments that very many fingerprints share are divided into parts, and each
part's tree is sent to the fingerprints of every other part, so no task holds
a whole crowded segment. A shard passes on a spanning forest of the links it
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import utf8
from lendflow.llm.words import chunks
from lendflow.operators.components import connected_components
from lendflow.sources.parquet import new_workspace, read_raw

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
COUNTED_SHINGLES = 1 << 16  # shingles whose bits are counted at once, 4 MB
TREE_NODES = 8192  # most fingerprints of one segment value in a tree, on average
SHARD_NODES = 65_536
SHARED_SEGMENT = 256  # fingerprints that agree in a choice of segments by chance, at most
SEARCHED_AT_ONCE = 256

_STEP = 65  # distances from 0 to 64


def fingerprint(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit of a text's fingerprint is 1 if it is set in over half of the hashes of its shingles."""
    hashes, sizes = [], []
    for text in texts:
        parts = text.lower().split()
        joined = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[: len(parts)]
        shingles = max(len(parts) - words + 1, min(len(parts), 1))
        last = ends[min(words, len(parts)) - 1 :] if parts else ends
        hashes += [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[:shingles].tolist(), last.tolist(), strict=True)]
        sizes.append(shingles)
    flat, owners = np.array(hashes, np.uint64), np.repeat(np.arange(len(texts)), sizes)
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(flat), COUNTED_SHINGLES):
        bits = np.unpackbits(flat[at : at + COUNTED_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owners[at : at + COUNTED_SHINGLES]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        ones[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    majority = 2 * ones > np.array(sizes)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0].astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, node)``: every document with its fingerprint as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(utf8(batch.column(1))):
                nodes = pa.array(fingerprint(texts).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + len(texts)], nodes], ["doc_id", "node"])
                at += len(texts)

    return map_batches(docs.select("doc_id", "text"), sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, node bigint")


class Forest:
    """BK-trees side by side, level by level.

    ``edges`` holds, for each node, its parent's position and its distance to
    it as one number. Nodes lie in ascending order of these, so the children of
    a node within a span of distances are neighbours.
    """

    def __init__(self, trees: np.ndarray, values: np.ndarray):
        """Trees of distinct ``values``; ``trees`` names the tree of each, in ascending order."""
        first = np.flatnonzero(np.append(True, trees[1:] != trees[:-1])[: len(trees)])
        self.trees, nodes, edges = trees[first], [values[first]], [np.full(len(first), -1)]
        above = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(trees))))
        rest = np.ones(len(trees), bool)
        rest[first] = False
        above, values, base = above[rest], values[rest], 0
        while len(values):
            base += len(nodes[-1])
            distance = np.bitwise_count(values ^ nodes[-1][above - base + len(nodes[-1])]).astype(np.int64)
            edge = above * _STEP + distance
            order = np.argsort(edge, kind="stable")
            edge, values = edge[order], values[order]
            new = np.append(True, edge[1:] != edge[:-1])
            nodes.append(values[new])
            edges.append(edge[new])
            above, values = (base + np.cumsum(new) - 1)[~new], values[~new]
        self.nodes, self.edges = np.concatenate(nodes), np.concatenate(edges)

    def within(self, trees: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of searched values and of the nodes of their tree that differ in at most ``radius`` bits."""
        for at in range(0, len(values), SEARCHED_AT_ONCE):
            asked = np.arange(at, min(at + SEARCHED_AT_ONCE, len(values)))
            node = np.searchsorted(self.trees, trees[asked])
            while len(asked):
                distance = np.bitwise_count(values[asked] ^ self.nodes[node]).astype(np.int64)
                near = distance <= radius
                yield asked[near], node[near]
                low = np.searchsorted(self.edges, node * _STEP + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edges, node * _STEP + np.minimum(distance + radius, 64), side="right")
                counts = high - low
                node = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                asked = np.repeat(asked, counts)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest label reachable from each position once ``a`` and ``b`` are linked too."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for ends in (labels[a], labels[b], a, b):
            np.minimum.at(new, ends, low)
        while (new[new] != new).any():
            new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def shard_links(table: pa.Table) -> pa.Table:
    """A spanning forest of the links between the fingerprints of one shard."""
    tree, node = table.column("tree").to_numpy(), table.column("node").to_numpy()
    held, asks = (table.column(c).to_numpy().astype(bool) for c in ("held", "asks"))
    order = np.flatnonzero(held)[np.lexsort((node[held], tree[held]))]
    forest = Forest(tree[order], node[order].view(np.uint64))
    names = np.unique(node)
    labels, places = np.arange(len(names)), np.searchsorted(names, forest.nodes.view(np.int64))
    trees, values = tree[asks], node[asks]
    own = np.searchsorted(names, values)
    for asked, found in forest.within(trees, values.view(np.uint64), RADIUS):
        a, b = own[asked], places[found]
        open_ = labels[a] != labels[b]
        if open_.any():
            labels = join_labels(labels, a[open_], b[open_])
    linked = labels != np.arange(len(names))
    return pa.table({"src": names[linked], "dst": names[labels[linked]]})


def segment_masks(fingerprints: int, radius: int = RADIUS) -> list[int]:
    """Bits of every choice of segments that two fingerprints within the radius may agree in.

    More and narrower segments are taken as fingerprints grow in number, so
    that few agree by chance.
    """
    count = radius + 1
    while fingerprints > SHARED_SEGMENT * 2 ** (64 * (count - radius) // count):
        count += 1
    cuts = [64 * k // count for k in range(count + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(c) for c in combinations(segments, count - radius)]


def links_within_radius(nodes: DataFrame, count: int) -> DataFrame:
    """``(src, dst)``: enough links between ``count`` distinct fingerprints to join all within the radius."""
    masks = [m - (1 << 64) if m >> 63 else m for m in segment_masks(count)]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("node").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)]))
    keyed = nodes.select("node", keys.alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    members = keyed.join(shared, "key").withColumn("parts", F.ceil(F.col("size") / TREE_NODES).cast("int"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    # The tree of a part meets the fingerprints of its own part and of all later ones.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = members.withColumn("part", part).withColumn("other", other).select(
        "node",
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tree"),
        (F.col("part") <= F.col("other")).alias("held"),
        (F.col("part") >= F.col("other")).alias("asks"),
    )
    total = shared.agg(F.coalesce(F.sum(F.col("size") * F.ceil(F.col("size") / TREE_NODES)), F.lit(0))).first()[0]
    shard = F.pmod("tree", F.lit(max(1, -(-int(total) // SHARD_NODES))))
    return cells.groupBy(shard.alias("shard")).applyInArrow(shard_links, "src bigint, dst bigint")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Every document with its ``fingerprint``, 16 hexadecimal digits, and its group.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``RADIUS`` bits. Shingles are runs of lower-case words,
    repeats included; a text with fewer words is one shingle. Texts without
    words, null ones too, have fingerprint zero and are linked like others.
    Repeated rows are one group. Documents without an id are linked too, and
    their group has no id only if none of its documents has one. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    place = new_workspace(spark, "simhash")
    fingerprints(docs).write.parquet(f"{place}/fingerprints")
    signed = spark.read.parquet(f"{place}/fingerprints")
    signed.groupBy("node").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{place}/nodes")
    nodes = spark.read.parquet(f"{place}/nodes")
    links_within_radius(nodes.select("node"), nodes.count()).write.parquet(f"{place}/links")
    links = spark.read.parquet(f"{place}/links")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), [links])
    named = nodes.join(groups, F.col("node") == F.col("id"), "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "group").select("node", "component_id")
    return signed.join(found, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with similar fingerprints."""
    return simhash_groups(read_raw(spark, root, "documents"))
