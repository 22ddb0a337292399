"""Groups documents whose word shingles overlap almost completely.

Texts with the same set of shingles become one node. Each node gets MinHash
samples; rows of them form band keys for candidate search, and all of them are
folded into an odd sketch: a bitmap of parities, so that the bits set in the
XOR of two sketches tell how many samples differ. For high similarities this
estimate is precise enough to throw out nearly all false candidates before any
text is compared.

Inside a bucket of equal band keys only a spanning forest of likely links is
kept, never all pairs. The forests join nodes into zones, and inside a zone
full shingle sets are compared: first every node against the centre of the
zone, then those that missed it against all others. Zones too large for one
task are split, with the centre in each part, and what missed the centre meets
every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import utf8
from lendflow.llm.selection import drop_documents, keep_one_row
from lendflow.llm.words import chunks, hash_words, mix, windows
from lendflow.operators.components import connected_components
from lendflow.operators.joins import broadcast_if_small
from lendflow.sources.parquet import new_workspace, read_raw

SHINGLE_WORDS = 5
PERCENT = 85  # least similarity of a link: shared shingles in a hundred of both texts' shingles
BANDS, BAND_ROWS = 25, 5  # two texts at the least similarity meet in no band once in a million
SKETCH_WORDS = 8  # 512 parities
BUCKET_NODES = 2048  # sets of a bucket's part; two parts meet at a time
ZONE_NODES = 1024

_SAMPLERS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def most_differing_bits(percent: int) -> int:
    """Bits that differ between the sketches of linked texts, with six standard deviations to spare."""
    samples, bits, similar = BANDS * BAND_ROWS, 64 * SKETCH_WORDS, percent / 100
    lowest = max(0.0, similar - 6 * sqrt(similar * (1 - similar) / samples))
    return int(bits / 2 * (1 - exp(-4 * samples * (1 - lowest) / bits))) + 1


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a shorter text is one shingle, one without words none."""
    hashes, first = hash_words([t.lower() for t in texts])
    return [np.unique(windows(hashes[a:b], words)) for a, b in zip(first[:-1], first[1:], strict=True)]


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a set of shingles."""
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def sample(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of sets that are not empty, one row each."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    everything = np.concatenate(sets)
    lowest = np.stack([np.minimum.reduceat(everything * a, starts) for a in _SAMPLERS], axis=1)
    keys = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(sets), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + lowest[:, k::BAND_ROWS])
    places = mix(lowest + _SAMPLERS) & np.uint64(64 * SKETCH_WORDS - 1)
    sketch = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(sets))
    for column in places.T:
        sketch[rows, column >> np.uint64(6)] ^= np.uint64(1) << (column & np.uint64(63))
    return keys, sketch


SIGNATURES = "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch array<bigint>"


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Node, band keys and sketch of every document; null for one without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(utf8(batch.column(2))):
                sets = shingle_sets(texts, words)
                filled = [k for k, s in enumerate(sets) if len(s)]
                lists = [[None] * len(sets), [None] * len(sets)]
                if filled:
                    for out, values in zip(lists, sample([sets[k] for k in filled]), strict=True):
                        for k, row in zip(filled, values.view(np.int64), strict=True):
                            out[k] = row
                columns = [batch.column(c)[at : at + len(sets)] for c in (0, 1)]
                columns += [pa.array([len(s) for s in sets]), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())]
                columns += [pa.array(x, pa.list_(pa.int64())) for x in lists]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SIGNATURES.split(", ")])
                at += len(sets)

    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), sign, SIGNATURES)


def likely_forest(sketches: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sketches that differ in at most ``most_bits`` bits.

    Each sketch is compared only with those not reached yet, so a dense family
    takes little more than one comparison per member.
    """
    links, reached, rest = [], [], np.arange(len(sketches))
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        i = reached.pop()
        near = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= most_bits
        found, rest = rest[near].tolist(), rest[~near]
        links += [(j, i) for j in found]
        reached += found
    return links


def likely_links(nodes: DataFrame, most_bits: int) -> DataFrame:
    """``(src, dst)`` of nodes that share a band key and have close sketches: enough of them to join what is joined.

    A crowded bucket is divided into parts, and every two parts of it meet in a
    task of their own.
    """
    keys = nodes.select("node", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / BUCKET_NODES).cast("int")
    members = keys.join(crowded, "key").select(
        "node", "key", F.pmod(F.xxhash64("node", "key"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    buckets = (
        members.join(nodes.select("node", "sketch"), "node").groupBy("key", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ends = members.offsets.to_numpy()
            flat = members.values
            names = flat.field("node").to_numpy()
            sketches = flat.field("sketch").values.to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
            links = set()
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                links.update((names[a + i], names[a + j]) for i, j in likely_forest(sketches[a:b], most_bits))
            pairs = np.array(list(links), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return map_batches(buckets.select("members"), link, "src bigint, dst bigint").distinct()


class SetIndex:
    """Shared shingles between one set and all sets of a group, through the shingles' owners."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners, self.sets = shingles[order], owners[order], sets

    def linked(self, i: int, percent: int) -> np.ndarray:
        """Positions of the sets that are similar enough to set ``i``, itself included."""
        first = np.searchsorted(self.shingles, self.sets[i])
        counts = np.searchsorted(self.shingles, self.sets[i], side="right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + self.sizes[i] - shared))


def group_links(index: SetIndex, centre: int, percent: int) -> np.ndarray:
    """The smallest position that each set is linked to, directly or through others."""
    labels = np.arange(len(index.sizes))

    def join(i: int) -> None:
        found = np.unique(labels[index.linked(i, percent)])
        labels[np.isin(labels, found)] = found[0]

    join(centre)
    for i in np.flatnonzero(labels != labels[centre]):
        join(int(i))
    return labels


def _sets_of(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]


def confirmed_links(sets: DataFrame, zones: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` of nodes linked on their full shingle sets, enough to join all that are linked within a zone."""
    parts = F.ceil(F.col("size") / ZONE_NODES).cast("int")
    own = F.array(F.pmod(F.xxhash64("node"), parts).cast("int"))
    everywhere = F.sequence(F.lit(0), parts - 1)
    members = sets.join(zones, "node").withColumn("parts", parts)

    def around_centre(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        index = SetIndex(_sets_of(table))
        named = np.flatnonzero(nodes == table.column("centre").to_numpy())
        labels = group_links(index, int(named[0]) if len(named) else 0, percent)
        missed = labels != labels[named[0]] if len(named) else np.ones(len(nodes), bool)
        return pa.table({"src": nodes, "dst": nodes[labels], "missed": missed})

    spread = members.withColumn("part", F.explode(F.when(F.col("node") == F.col("centre"), everywhere).otherwise(own)))
    place = new_workspace(sets.sparkSession, "near-duplicates")
    spread.groupBy("zone", "part").applyInArrow(around_centre, "src bigint, dst bigint, missed boolean").write.parquet(place)
    near = sets.sparkSession.read.parquet(place)

    # In a divided zone, what missed the centre has met only its own part so far.
    late = near.filter("missed").select(F.col("src").alias("node")).join(zones.filter(F.col("size") > ZONE_NODES), "node")
    late_parts = late.groupBy("zone").agg(F.ceil(F.count("*") / ZONE_NODES).cast("int").alias("late_parts"))
    open_zones = members.join(late_parts, "zone")
    fixed = open_zones.withColumn("part", own[0]).withColumn("late_part", F.explode(F.sequence(F.lit(0), F.col("late_parts") - 1)))
    moving = (
        open_zones.join(late.select("node"), "node", "left_semi")
        .withColumn("late_part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("late_parts")).cast("int"))
        .withColumn("part", F.explode(everywhere))
    )
    columns = ["zone", "part", "late_part", "node", "shingles"]

    def across_parts(table: pa.Table) -> pa.Table:
        nodes, late_ones = table.column("node").to_numpy(), np.flatnonzero(table.column("late").to_numpy())
        index = SetIndex(_sets_of(table))
        links = [(nodes[i], nodes[j]) for i in late_ones for j in index.linked(int(i), percent) if nodes[i] != nodes[j]]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    both = fixed.select(*columns, F.lit(False).alias("late")).unionByName(moving.select(*columns, F.lit(True).alias("late")))
    far = both.groupBy("zone", "part", "late_part").applyInArrow(across_parts, "src bigint, dst bigint")
    return near.select("src", "dst").unionByName(far)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with its number of shingles and its group.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document that bears it. Documents without words, or with
    a null text, are alone. Repeated rows of one id are one group and all marked
    alike. ``text_key`` tells texts of equal ids apart, and ``group_key`` names
    the group also where ids are null; it is null without words.
    """
    spark = docs.sparkSession
    place = new_workspace(spark, "near-duplicates")
    signatures(docs, words).write.parquet(f"{place}/signatures")
    signed = spark.read.parquet(f"{place}/signatures")
    worded = signed.filter(F.col("node").isNotNull())
    nodes = worded.dropDuplicates(["node"]).select("node", "bands", "sketch")

    likely_links(nodes, most_differing_bits(percent)).write.parquet(f"{place}/likely")
    likely = spark.read.parquet(f"{place}/likely")
    ends = likely.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    labelled = connected_components(ends.select("id"), [likely]).join(ends, "id")
    centres = labelled.groupBy("component").agg(
        F.count("*").alias("size"), F.max(F.struct("degree", "id"))["id"].alias("centre")
    )
    labelled.join(centres, "component").select(
        F.col("id").alias("node"), F.col("component").alias("zone"), "size", "centre"
    ).write.parquet(f"{place}/zones")
    zones = spark.read.parquet(f"{place}/zones")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(utf8(batch.column(1))):
                sets = [s.tobytes() for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + len(sets)], pa.array(sets, pa.binary())], ["node", "shingles"])
                at += len(sets)

    bearers = (
        worded.join(zones.select("node"), "node", "left_semi").groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("row")).select("node", "row.doc_id", "row.text_key")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.text_key"))
    texts = docs.select("doc_id", "text").alias("d").join(broadcast_if_small(bearers, 1_000_000).alias("b"), same).select("node", "text")
    map_batches(texts, to_sets, "node bigint, shingles binary").dropDuplicates(["node"]).write.parquet(f"{place}/sets")

    links = confirmed_links(spark.read.parquet(f"{place}/sets"), zones, percent)
    groups = connected_components(zones.select(F.col("node").alias("id")), [links])
    firsts = (
        worded.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(groups, F.col("node") == F.col("id"), "left")
        .select("node", "first_id", F.coalesce("component", "node").alias("group_key"))
    )
    smallest = firsts.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    return (
        signed.select("doc_id", "text_key", "n_shingles", "node")
        .join(firsts.join(smallest, "group_key").drop("first_id"), "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select(
            "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_key", "group_key",
        )
    )


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` found: the one with the smallest id."""
    rows = groups.filter(F.col("group_key").isNotNull()).groupBy("group_key", "doc_id", "text_key").count()
    key = F.struct("doc_id", "text_key")
    crowded = rows.groupBy("group_key").agg(F.min(key).alias("first"), F.sum("count").alias("rows")).filter("rows > 1")
    members = rows.join(crowded, "group_key").withColumn("is_first", key.eqNullSafe(F.col("first")))
    single = drop_documents(docs, members.filter(~F.col("is_first")))
    return keep_one_row(single, members.filter(F.col("is_first") & (F.col("count") > 1)))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id. Rows without words all stay."""
    place = new_workspace(docs.sparkSession, "near-duplicates")
    near_duplicates(docs).filter(F.col("group_key").isNotNull()).write.parquet(place)
    return one_per_group(docs, docs.sparkSession.read.parquet(place))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(read_raw(spark, root, "documents")).drop("text_key", "group_key")
