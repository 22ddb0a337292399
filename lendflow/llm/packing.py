"""Packs documents into fixed-length training sequences with few gaps.

Documents are encoded and reduced to piece lengths; only documents longer than
a sequence are cut. Pieces are dealt at random into blocks of a few thousand,
and each block is packed on its own: best fit on falling lengths, then a local
search that empties the least filled sequences by moving documents, exchanging
one for one or two for one, each time raising the sum of squared fills. A
block leaves at most a fraction of a sequence unused beyond what its lengths
force, so blocks cost next to nothing at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import chunk_encoder, utf8, vocabulary_path
from lendflow.sources.parquet import new_workspace, read_raw

SEQUENCE_TOKENS = 2048
BLOCK_PIECES = 4096

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions; each item, longest first, goes to the fullest bin that holds it."""
    bins: list[list[int]] = []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by room left
    rooms = 0  # bit r is set while free[r] has bins
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        free[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empties sequences by exchanges between underfull ones, until none can go or no exchange is left.

    Taking the least filled bin first, its documents move to fuller bins, alone
    or in exchange for a shorter document; two of them may replace one. Every
    exchange carries tokens from a less filled to a fuller bin, which raises
    the sum of squared fills, so the search ends.
    """
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    home = np.empty(len(lengths), np.int64)
    for at, members in enumerate(bins):
        home[members] = at
    fewest = -(-int(lengths.sum()) // capacity)

    def exchange(victim: int) -> bool:
        room = capacity - fill
        fuller = (room > 0) & (fill >= fill[victim])
        fuller[victim] = False
        items = np.flatnonzero(fuller[home])
        own = sorted(bins[victim], key=lambda i: -lengths[i])
        for group in [[i] for i in own] + [own[k : k + 2] for k in range(len(own) - 1)]:
            size = int(lengths[group].sum())
            fits = np.flatnonzero(fuller & (room >= size))
            if len(fits):
                target, back = int(fits[np.argmin(room[fits])]), []
            else:
                gain = size - lengths[items]
                good = np.flatnonzero((gain > 0) & (gain <= room[home[items]]))
                if not len(good):
                    continue
                swapped = int(items[good[np.argmax(gain[good])]])
                target, back = int(home[swapped]), [swapped]
            bins[victim] = [i for i in bins[victim] if i not in group] + back
            bins[target] = [i for i in bins[target] if i not in back] + group
            home[group], home[back] = target, victim
            change = size - int(lengths[back].sum())
            fill[victim] -= change
            fill[target] += change
            return True
        return False

    moved = True
    while moved and np.count_nonzero(fill) > fewest:
        moved = False
        for victim in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[victim] < capacity and exchange(victim):
                moved = True
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, tokenizer: str | None, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each encoded document, ``end_id`` appended; a null text has only that id."""
    path, end = vocabulary_path(tokenizer), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = encoder.text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` in that sequence.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    kept = f"{new_workspace(spark, 'packing')}/pieces"
    document_pieces(docs, tokenizer, capacity, end_id).withColumn("deal", F.monotonically_increasing_id()).write.parquet(kept)
    pieces = spark.read.parquet(kept)
    blocks = max(1, -(-pieces.count() // block_pieces))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        block = table.column("block")[0].as_py()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = (block << 32) + number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return (
            table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offset))
        )

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("deal"), F.lit(blocks))).drop("deal")
    return dealt.groupBy("block").applyInArrow(pack, f"{PIECES}, sequence_id bigint, offset bigint")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_raw(spark, root, "documents"))
