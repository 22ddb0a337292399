"""Mines hard negatives for anchors from blocks of vectors along a Hilbert curve.

Vectors are sorted by label and by their place on a Hilbert curve, and written
to Parquet in blocks of neighbours. Each block has a zone map: the least and
the greatest value of every dimension. Interval arithmetic on an anchor and a
zone map bounds the anchor's scores with all vectors of the block, and so tells
whether the block can hold anything for it.

Two searches run over the blocks. The first finds each anchor's positives; its
starting bound is the anchor's own block. Their scores open windows, and the
second search fills each window with the best vectors of other labels. Blocks
that no anchor needs are left out before their vectors are read, and each task
raises its bounds as it finds more.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.operators.joins import broadcast_if_small
from lendflow.sources.parquet import new_workspace

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # a negative's score in hundredths of the positive's
BLOCK_ROWS = 256
ANCHORS_AT_ONCE = 20_000
CURVE_DIMENSIONS, CURVE_BITS = 15, 4  # dimensions with the greatest spread, and bits of each
SCORED_AT_ONCE = 1 << 20  # scores that are held at a time, 8 MB

_FAR = np.iinfo(np.int64).max // 4


def quantised(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray | None]]:
    """Whole-number vectors of a column of lists, and which are usable: no null, no component that is null or not finite."""
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(SCALE * flat)
        fits = np.abs(whole) < 2**31
    ends = column.offsets.to_numpy()
    missing = column.is_null().to_numpy(zero_copy_only=False)
    usable = np.array([not m and bool(fits[a:b].all()) for m, a, b in zip(missing, ends[:-1], ends[1:], strict=True)], bool)
    return usable, [whole[a:b].astype("<i4") if ok else None for ok, a, b in zip(usable, ends[:-1], ends[1:], strict=True)]


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid cells (rows) with ``bits`` bits in each dimension."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # undo the turns of the curve, from the largest cubes to the smallest
        side = 1 << bit
        for row in x:
            beyond = (row & side) != 0
            swap = np.where(beyond, 0, (x[0] ^ row) & (side - 1))
            x[0] ^= np.where(beyond, side - 1, swap)
            row ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


ROWS = "vec_id bigint, label bigint, vector binary"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Usable rows as ``(vec_id, label, vector)`` with little-endian 32-bit components."""
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, vectors = quantised(batch.column(2))
            keep = pa.array(np.flatnonzero(usable))
            columns = [batch.column(0).take(keep), batch.column(1).take(keep), pa.array([v.tobytes() for v in vectors if v is not None], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector"])

    return map_batches(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"), scale, ROWS)


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Binary vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors.to_pylist(), strict=True):
        values = np.frombuffer(vector, "<i4")
        row[: len(values)] = values
    return out


def spread_of(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, size))
        for batch in batches:
            x = matrix(batch.column(0), size).astype(np.float64)
            sums += [np.full(size, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]
        columns = [pa.array(np.arange(size)), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, ["dimension", "n", "total", "squares"])

    sums = map_batches(rows.select("vector"), add, "dimension bigint, n double, total double, squares double")
    table = sums.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).orderBy("dimension").toArrow()
    n, total, squares = (table.column(c).to_numpy() for c in ("n", "total", "squares"))
    mean = total / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0))


BLOCKS = "block bigint, label bigint, low binary, high binary, ids binary, vectors binary"


def write_blocks(rows: DataFrame, size: int, path: str) -> None:
    """Distinct rows in blocks of one label and of neighbours on the curve, with their zone maps."""
    mean, deviation = spread_of(rows, size)
    used = np.sort(np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS])
    bits = CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(2), size)[:, used]
            cells = np.floor((x - mean[used]) / np.maximum(deviation[used], 1e-9) * 2 ** (bits - 2)) + 2 ** (bits - 1)
            places = curve_places(np.clip(cells, 0, 2**bits - 1), bits) if len(used) else np.zeros(len(x), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], ["vec_id", "label", "vector", "place"])

    order = ["label", "place", "vec_id", "vector"]
    sorted_rows = map_batches(rows, place, f"{ROWS}, place bigint").repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last = None

        def block() -> pa.RecordBatch:
            ids = np.array([r[0] for r in held], np.int64)
            x = matrix(pa.array([r[2] for r in held], pa.binary()), size)
            in_order = np.argsort(ids, kind="stable")
            parts = [x.min(axis=0), x.max(axis=0), ids[in_order], x[in_order]]
            data = [p.astype("<i8" if k == 2 else "<i4").tobytes() for k, p in enumerate(parts)]
            columns = [pa.array([held[0][1]]), *[pa.array([d], pa.binary()) for d in data]]
            return pa.RecordBatch.from_arrays(columns, ["label", "low", "high", "ids", "vectors"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if row == last:
                    continue
                last = row
                if held and (row[1] != held[-1][1] or len(held) == BLOCK_ROWS):
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    cut_rows = map_batches(sorted_rows.drop("place"), cut, BLOCKS.split(", ", 1)[1])
    cut_rows.select(F.monotonically_increasing_id().alias("block"), "*").write.parquet(path)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor (row) can have with a vector of each zone (column)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return product(up, low) + product(down, high), product(up, high) + product(down, low)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T


class Windows:
    """The best vectors of each anchor's windows so far: highest scores, then smallest ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, top: int):
        """Windows from ``low`` to ``high``, anchors by windows; an empty one has ``low`` above ``high``."""
        self.vectors, self.ids, self.labels, self.low, self.high = vectors, ids, labels, low.copy(), high
        self.same_label = same_label
        self.scores = np.full((*low.shape, top), -_FAR)
        self.found = np.full((*low.shape, top), _FAR)

    def open_for(self, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors (rows) may find something in which zones (columns)."""
        least, most = bounds(self.vectors, low, high)
        fits = np.zeros(least.shape, bool)
        for bottom, top in zip(self.low.T[:, :, None], self.high.T[:, :, None], strict=True):
            fits |= (most >= bottom) & (least <= top) & (bottom <= top)
        return fits & ((self.labels[:, None] == labels) == self.same_label)

    def read(self, anchors: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scores a block, whose ids ascend, for some anchors and keeps what belongs in their windows."""
        top = self.scores.shape[2]
        for at in range(0, len(anchors), max(1, SCORED_AT_ONCE // len(ids))):
            some = anchors[at : at + max(1, SCORED_AT_ONCE // len(ids))]
            scores = product(self.vectors[some], vectors)
            other = ids != self.ids[some, None]
            for w in range(self.low.shape[1]):
                inside = other & (scores >= self.low[some, w : w + 1]) & (scores <= self.high[some, w : w + 1])
                rows = np.flatnonzero(inside.any(axis=1))
                if len(rows):
                    masked = np.where(inside[rows], scores[rows], -_FAR)
                    best = np.argsort(-masked, axis=1, kind="stable")[:, :top]
                    self._merge(some[rows], w, np.take_along_axis(masked, best, axis=1), ids[best])

    def _merge(self, anchors: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        top = self.scores.shape[2]
        scores = np.concatenate([self.scores[anchors, window], scores], axis=1)
        ids = np.where(scores > -_FAR, np.concatenate([self.found[anchors, window], ids], axis=1), _FAR)
        order = np.lexsort((ids, -scores), axis=-1)[:, :top]
        self.scores[anchors, window] = np.take_along_axis(scores, order, axis=1)
        self.found[anchors, window] = np.take_along_axis(ids, order, axis=1)
        self.low[anchors, window] = np.maximum(self.low[anchors, window], self.scores[anchors, window, -1])


def _zones(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return batch.column(1).to_numpy(), matrix(batch.column(2), size), matrix(batch.column(3), size)


FOUND = "anchor bigint, window int, id bigint, score bigint"


def search(blocks: DataFrame, windows: Windows) -> DataFrame:
    """``(anchor, window, id, score)``: the best vectors of each window over all blocks; ``anchor`` is a position."""
    held, size, top = blocks.sparkSession.sparkContext.broadcast(windows), windows.vectors.shape[1], windows.scores.shape[2]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORED_AT_ONCE // len(held.value.ids))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                needed = held.value.open_for(*_zones(batch, size)).any(axis=0)
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(needed))], ["block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(held.value)
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                anchors = np.flatnonzero(own.open_for(*_zones(one, size))[:, 0])
                if len(anchors):
                    ids = np.frombuffer(one.column(4)[0].as_py(), "<i8")
                    own.read(anchors, ids, np.frombuffer(one.column(5)[0].as_py(), "<i4").reshape(len(ids), size).astype(np.int64))
        anchor, window, place = np.nonzero(own.scores > -_FAR)
        columns = [pa.array(anchor), pa.array(window, pa.int32()), *[pa.array(x[anchor, window, place]) for x in (own.found, own.scores)]]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "window", "id", "score"])

    needed = map_batches(blocks.select("block", "label", "low", "high"), choose, "block bigint")
    chosen = blocks.join(broadcast_if_small(needed, 1_000_000), "block", "left_semi")
    found = map_batches(chosen, read, FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)


def first_bounds(blocks: DataFrame, size: int, every: int, positives: int) -> DataFrame:
    """Anchors with the score that a positive needs at least, known from the anchor's own block."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, ids, vectors in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                ids = np.frombuffer(ids, "<i8")
                x = np.frombuffer(vectors, "<i4").reshape(len(ids), size).astype(np.int64)
                chosen = np.flatnonzero(ids % every == 0)
                scores = np.where(ids == ids[chosen, None], -_FAR, product(x[chosen], x))
                least = np.sort(scores, axis=1)[:, -positives] if len(ids) > positives else np.full(len(chosen), -_FAR)
                columns = [pa.array(ids[chosen]), pa.array(np.full(len(chosen), label)), pa.array([v.astype("<i4").tobytes() for v in x[chosen]], pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(least)], ["vec_id", "label", "vector", "least"])

    return map_batches(blocks.select("label", "ids", "vectors"), start, f"{ROWS}, least bigint")


RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def mine_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    ``embeddings`` has vec_id, label and embedding. Vectors are scaled to whole
    numbers, and scores are their inner products. Anchors are the rows whose
    id is divisible by ``ANCHOR_EVERY``; positives are their best rows of the
    same label, negatives the best of other labels with a score from ``LOWEST``
    to ``HIGHEST`` hundredths of the positive's. Equal scores go by id.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that is not finite or beyond 32 bits. Shorter vectors count
    as ending in zeros. Repeated rows count once; rows of one id that differ are
    apart, but never in each other's results. Without usable rows the result is
    empty.
    """
    spark = embeddings.sparkSession
    place = new_workspace(spark, "hard-negatives")
    whole_vectors(embeddings).write.parquet(f"{place}/rows")
    rows = spark.read.parquet(f"{place}/rows")
    size = (rows.agg(F.max(F.length("vector"))).first()[0] or 0) // 4
    write_blocks(rows, size, f"{place}/blocks")
    blocks = spark.read.parquet(f"{place}/blocks")
    first_bounds(blocks, size, ANCHOR_EVERY, POSITIVES).write.parquet(f"{place}/anchors")
    anchors = spark.read.parquet(f"{place}/anchors")
    parts = -(-anchors.count() // ANCHORS_AT_ONCE)
    for part in range(parts):
        table = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, labels, least = (table.column(c).to_numpy() for c in ("vec_id", "label", "least"))
        vectors = matrix(table.column("vector"), size)
        positives = Windows(vectors, ids, labels, least[:, None], np.full((len(ids), 1), _FAR), True, POSITIVES)
        best = search(blocks, positives).toArrow()
        anchor, at = best.column("anchor").to_numpy(), best.column("place").to_numpy() - 1
        score = np.zeros((len(ids), POSITIVES), np.int64)
        known, names = np.zeros(score.shape, bool), np.zeros(score.shape, np.int64)
        score[anchor, at], names[anchor, at], known[anchor, at] = best.column("score").to_numpy(), best.column("id").to_numpy(), True
        low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
        negatives = Windows(vectors, ids, labels, np.where(known, low, _FAR), np.where(known, high, -_FAR), False, NEGATIVES)
        pairs = pa.table({
            "anchor": np.repeat(np.arange(len(ids)), POSITIVES)[known.ravel()],
            "window": np.tile(np.arange(POSITIVES, dtype=np.int32), len(ids))[known.ravel()],
            "anchor_id": np.repeat(ids, POSITIVES)[known.ravel()],
            "positive_id": names[known],
            "positive_score": score[known],
        })
        search(blocks, negatives).join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{place}/found/{part}")
    if not parts:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(*[f"{place}/found/{part}" for part in range(parts)])
