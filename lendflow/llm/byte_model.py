"""Counts of byte n-grams and a model that predicts the next byte of a text from them.

A gram of up to eight bytes is packed into one 64-bit integer, so a context or
a shorter gram is a shift or a mask of it, in Spark as in numpy. The model has
one level per gram length, each kept in sorted hash arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import utf8
from lendflow.llm.hash_array import HashArray
from lendflow.llm.words import chunks

MERGED_GRAMS = 2_000_000
COUNTED_BYTES = 2 << 20
PAIRS = 1 << 16  # values of two bytes


def pack_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each byte of each text and at one end byte after it, with each text's first entry.

    Texts start in a context of end bytes, so nothing carries over from one to the next.
    """
    end = b"\0"
    data = np.frombuffer(end * (order - 1) + (end * order).join(texts) + end, np.uint8)
    grams = np.zeros(len(data) - order + 1, np.uint64)
    for k in range(order):
        grams = (grams << np.uint64(8)) | data[k : k + len(grams)]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes + order - 1) - (sizes + order - 1)
    keep = np.ones(len(grams), bool)
    for k in range(order - 1):  # grams that end in the padding between two texts
        keep[starts[1:] - 1 - k] = False
    return grams[keep], np.cumsum(sizes) - sizes


def count_grams(docs: DataFrame, order: int, prepare: Callable[[bytes], bytes]) -> DataFrame:
    """``(gram, c)`` over all texts of the only column of ``docs``; tasks add up their own counts first."""

    def merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        return grams[first], np.add.reduceat(counts, first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list = []
        held = 0

        def emit() -> pa.RecordBatch:
            grams, counts = merge(parts)
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "c"])

        for batch in batches:
            for texts in chunks(utf8(batch.column(0)), COUNTED_BYTES):
                parts.append(np.unique(pack_grams([prepare(t) for t in texts], order)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > MERGED_GRAMS:
                    parts = [merge(parts)]
                    held = len(parts[0][0])
                    if held > MERGED_GRAMS // 2:
                        yield emit()
                        parts, held = [], 0
        if parts:
            yield emit()

    return map_batches(docs, count, "gram bigint, c bigint").groupBy("gram").agg(F.sum("c").alias("c"))


def context_of(gram: Column) -> Column:
    """A packed gram without its last byte."""
    return F.shiftrightunsigned(gram, 8)


def last_bytes(gram: Column, n: int) -> Column:
    """The last ``n`` bytes of a packed gram."""
    return gram.bitwiseAND((1 << (8 * n)) - 1)


class BackoffModel:
    """log10 probabilities of bytes after their contexts.

    ``levels[n - 1]`` has the grams of n bytes that are held, with the log10
    probability of their last byte, and the log10 weight of falling back from
    a context of n - 1 bytes. A context that is not held falls back for free.
    A byte that no level holds has the same probability as any other.

    A model too large for one task comes in parts. All that is looked up for a
    byte shares the two bytes before it, so each part knows all about the bytes
    after its own range of pairs, and adds nothing for others.
    """

    def __init__(self, pairs: tuple[int, int] = (0, PAIRS)) -> None:
        self.pairs = pairs
        self.levels: list[tuple[HashArray, HashArray]] = []
        self.unseen = -np.log10(256)

    def add_level(self, grams: np.ndarray, chances: np.ndarray, contexts: np.ndarray, fallbacks: np.ndarray) -> None:
        """Adds the next longer grams, with the chance of their last byte and the share that falls back."""
        logs = [np.log10(np.clip(x, 1e-9, 1)).astype(np.float32) for x in (chances, fallbacks)]
        self.levels.append((HashArray(grams, logs[0]), HashArray(contexts, logs[1])))

    def shorter(self, grams: np.ndarray) -> np.ndarray:
        """Chance of the last byte of each gram of the next level by the levels held so far."""
        return 10 ** self.score(grams.astype(np.uint64) & np.uint64((1 << (8 * len(self.levels))) - 1))

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each packed gram of ``len(levels)`` bytes."""
        out = np.zeros(len(grams), np.float64)
        open_, rest = np.arange(len(grams)), grams
        for n in range(len(self.levels), 0, -1):
            known, fallback = self.levels[n - 1]
            held, value = known.find(rest)
            out[open_] += value
            open_, rest = open_[~held], rest[~held]
            out[open_] += fallback.find(rest >> np.uint64(8))[1]
            rest = rest & np.uint64((1 << (8 * (n - 1))) - 1)
        out[open_] += self.unseen
        return out

    def texts(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each whole text and its end, or this part's share of it."""
        grams, starts = pack_grams(texts, len(self.levels))
        if self.pairs == (0, PAIRS):
            return np.add.reduceat(self.score(grams), starts)
        pair = (grams >> np.uint64(8)) & np.uint64(PAIRS - 1)
        own = (pair >= self.pairs[0]) & (pair < self.pairs[1])
        scores = np.zeros(len(grams))
        scores[own] = self.score(grams[own])
        return np.add.reduceat(scores, starts)
