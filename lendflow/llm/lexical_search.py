"""Ranks all documents for every query text by dense matrix products.

Queries are taken in tiles. The terms of a tile's queries form a compact
vocabulary, and a tile of documents becomes a dense matrix of their impacts on
it. One product of both matrices scores every document for every query of the
tile. All impacts and weights are whole numbers, and terms are grouped so that
no partial sum reaches 2**53; float64 products are therefore exact.

Each task keeps the best documents it has seen for each query. Documents that
tie with the last of them stay until their ids decide, so the ranking does not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import utf8
from lendflow.llm.words import chunks, hash_words
from lendflow.operators.joins import has_at_most
from lendflow.sources.parquet import new_workspace, read_raw

TOP = 20
BLOCK_TERMS = 1_000_000  # terms of queries that are broadcast at once, about 30 MB
FILTER_TERMS = 4_000_000  # distinct terms that are broadcast to thin out documents, 32 MB
TILE_QUERIES = 256
TILE_CELLS = 2_000_000  # cells of a matrix of impacts or scores, 16 MB
IMPACT_LIMIT = 1_000_000  # impacts are below this
WEIGHT_ROOM = 2**52 // IMPACT_LIMIT

# Term characters are digits, letters and everything outside ASCII; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case terms in order, and where each text's terms begin, with the end as last entry."""
    return hash_words([t.translate(_TERM_BYTES) for t in texts])


def count_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, times)`` of the distinct terms of each text, in order of texts, and terms per text with repeats."""
    terms, first = term_hashes(texts)
    lengths = np.diff(first)
    owners = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((terms, owners))
    terms, owners = terms[order], owners[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1]))[: len(terms)])
    return owners[new], terms[new], np.diff(np.append(new, len(terms))), lengths


POSTINGS = "length bigint, terms array<bigint>, times array<int>"


def postings(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, number of terms, and distinct terms with their repeats, for every row's text.

    With ``wanted``, ascending term hashes, other terms are left out of the lists.
    """
    held = rows.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(utf8(batch.column(1))):
                owners, terms, times, lengths = count_terms(texts)
                if held is not None:
                    known = np.append(held.value, np.uint64(0))[np.searchsorted(held.value, terms)] == terms
                    owners, terms, times = owners[known], terms[known], times[known]
                ends = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at : at + len(texts)],
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                    ],
                    [key, "length", "terms", "times"],
                )
                at += len(texts)

    return map_batches(rows.select(key, "text"), count, f"{key} {rows.schema[key].dataType.simpleString()}, {POSTINGS}")


def exact_parts(weights: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """``(first, end, part)``: slices of columns whose float64 parts add up to ``weights``.

    A product of a part with impacts stays below 2**53 in every partial sum.
    """
    parts = []
    while weights.any():
        piece = np.minimum(weights, WEIGHT_ROOM // 2)
        group = np.cumsum(piece.max(axis=0)) // (WEIGHT_ROOM // 2)
        cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        parts += [(a, b, piece[:, a:b].T.astype(np.float64)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        weights = weights - piece
    return parts


class QueryTile:
    """Weights of some queries over their own vocabulary."""

    def __init__(self, first: int, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.first, self.size = first, int(queries.max()) + 1 if len(queries) else 0
        self.vocabulary, columns = np.unique(terms, return_inverse=True)
        dense = np.zeros((self.size, len(self.vocabulary)), np.int64)
        dense[queries, columns] = weights
        self.parts = exact_parts(dense)

    def scores(self, docs: int, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Scores of ``docs`` documents for each query, from the documents' terms."""
        columns = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        held = self.vocabulary[columns] == terms
        dense = np.zeros((docs, len(self.vocabulary)))
        dense[owners[held], columns[held]] = impacts[held]
        total = np.zeros((docs, self.size), np.int64)
        for a, b, part in self.parts:
            total += (dense[:, a:b] @ part).astype(np.int64)
        return total


class Best:
    """The best documents of each query so far: highest scores, then smallest ids, null ids last."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.found = np.zeros((4, 0), np.int64)  # query, score, no id, id
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, first: int, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """Takes scores of documents (rows) for the queries from ``first`` on (columns)."""
        least = self.least[first : first + scores.shape[1]]
        if len(scores) > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, axis=0)[-self.top])
        rows, columns = np.nonzero(scores >= least)
        self.new.append(np.stack([columns + first, scores[rows, columns], missing[rows], ids[rows]]))
        self.waiting += len(rows)
        if self.waiting > max(TILE_CELLS // 4, 2 * self.found.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        """Keeps only the best; returns them in ranking order of each query."""
        query, score, missing, ids = found = np.concatenate([self.found, *self.new], axis=1)
        found = found[:, np.lexsort((ids, missing, -score, query))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == self.top - 1]
        self.least[last[0]] = last[1]
        self.found, self.new, self.waiting = found[:, place < self.top], [], 0
        return self.found


def impacts_of(times: np.ndarray, lengths: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """Impact of a term that occurs ``times`` in a text of ``lengths`` terms, saturating and lower in long texts."""
    norm = 75 + 25 * lengths * docs // max(terms, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def search_block(docs: DataFrame, block: pa.Table, item_type: pa.DataType, count: int, terms: int, top: int, schema: str) -> DataFrame:
    """Each task's best documents for every item of ``block``, a table of (item_id, term, weight)."""
    spark = docs.sparkSession
    items = pa.array(block.column("item_id").unique().to_pylist(), item_type)
    query = pa.compute.index_in(block.column("item_id"), items).to_numpy()
    term, weight = block.column("term").to_numpy().view(np.uint64), block.column("weight").to_numpy()
    order = np.argsort(query, kind="stable")
    query, term, weight = query[order], term[order], weight[order]
    tiles = []
    for first in range(0, len(items), TILE_QUERIES):
        a, b = np.searchsorted(query, [first, first + TILE_QUERIES])
        tiles.append((first, query[a:b] - first, term[a:b], weight[a:b]))
    held = spark.sparkContext.broadcast((items, tiles))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, tiles = held.value
        tiles = [QueryTile(*t) for t in tiles]
        best = Best(len(items), top)
        for batch in batches:
            ends, lengths = batch.column(2).offsets.to_numpy(), batch.column(1).to_numpy()
            flat, times = batch.column(2).values.to_numpy().view(np.uint64), batch.column(3).values.to_numpy().astype(np.int64)
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            for tile in tiles:
                step = max(1, TILE_CELLS // max(len(tile.vocabulary), tile.size, 1))
                for at in range(0, len(ids), step):
                    rows = slice(at, at + step)
                    bounds = ends[at : at + step + 1]
                    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                    within = slice(bounds[0], bounds[-1])
                    impacts = impacts_of(times[within], lengths[rows][owners], count, terms)
                    best.add(tile.first, tile.scores(len(bounds) - 1, owners, flat[within], impacts), missing[rows], ids[rows])
        query, score, missing, ids = best.settle()
        columns = [items.take(pa.array(query)), pa.array(ids, mask=missing.astype(bool)), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return map_batches(docs, search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every item: item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it; its impact
    grows with its occurrences and falls with the document's length. Equal
    scores are ranked by ascending ``doc_id``, documents without an id last.

    Null and empty texts match nothing. Repeated documents rank side by side.
    Repeated items count once; different texts under one ``item_id``, null
    included, are one item with the terms of all. An empty table on either side
    gives no rows.
    """
    spark = docs.sparkSession
    place = new_workspace(spark, "lexical-search")
    item_field = items.schema["item_id"].dataType
    counted = postings(items.select("item_id", "text").distinct(), "item_id")
    counted.select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy(
        "item_id", F.col("t.terms").alias("term")
    ).agg(F.sum("t.times").alias("times")).write.parquet(f"{place}/items")
    asked = spark.read.parquet(f"{place}/items")

    vocabulary, wanted = asked.select("term").distinct(), None
    if has_at_most(vocabulary, FILTER_TERMS):
        wanted = np.sort(vocabulary.toArrow().column("term").to_numpy().view(np.uint64))
    postings(docs, "doc_id", wanted).write.parquet(f"{place}/documents")
    found = spark.read.parquet(f"{place}/documents")
    count, terms = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()

    holders = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("df") + 1)))
    asked.join(holders, "term").select("item_id", "term", (weight * F.col("times")).alias("weight")).write.parquet(f"{place}/weights")
    weights = spark.read.parquet(f"{place}/weights")
    blocks = -(-weights.count() // BLOCK_TERMS)
    schema = f"item_id {item_field.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint"
    for block in range(blocks):
        part = weights.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        matching = found.filter(F.size("terms") > 0)
        search_block(matching, part, to_arrow_type(item_field), count, terms, top, schema).write.parquet(f"{place}/best/block={block}")
    if not blocks:
        return spark.createDataFrame([], schema).select("item_id", F.lit(0).alias("rank"), "doc_id", "score")
    best = spark.read.schema(schema).parquet(*[f"{place}/best/block={block}" for block in range(blocks)])
    return top_rows(best, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], top).select("item_id", "rank", "doc_id", "score")


def top_rows(rows: DataFrame, keys: list[str], order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each key with their ``rank``; every task sends at most as many on."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("rank") <= top)


def run_rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return rank_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
