"""Scores documents for toxicity with a classifier that is blind to which group is named.

The classifier is a logistic regression over the words and word beginnings that
tell toxic from clean documents best. Labelled texts that name a group are
copied with the group exchanged for another of the same kind, and any change
of the score between a text and its copy is penalised. A group that the toxic
examples happen to mention more often then earns no weight of its own, so
neutral mentions are not flagged.

It is fitted on a bounded sample of the labelled documents (``MOST_LABELLED``)
and scores every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.folds import fold
from lendflow.sources.parquet import read_raw

MOST_LABELLED = 20_000  # labelled documents that the classifier is fitted on
MOST_FEATURES = 1024  # size of the classifier
COUNTED_FEATURES = 50_000  # distinct ones that a task adds up before it passes the counts on
BLOCK_ROWS = 512  # labelled texts that are a dense matrix at a time, 2 MB
LEAST_CHI_SQUARE = 11.0  # of a feature and the label; chance reaches it once in a thousand features
BEGINNINGS = (4, 5)  # letters of a word's beginning that count as features
THRESHOLD = 0.3
RIDGE = 0.1
SWAP_PENALTY = 50.0

# Interchangeable names of groups, by kind and language.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "gays", "lesbians", "transgender", "straight"),
    ("woman", "man", "girl", "boy", "gay", "lesbian", "queer", "heterosexual"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "homosexuelle"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "homosexuels"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "homosexuales"),
)
_OTHERS = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_LETTERS = re.compile(r"[^\W\d_]+")


def words_in(text: str | None) -> set[str]:
    """Distinct lower-case runs of letters."""
    return set(_LETTERS.findall(text.lower())) if text else set()


def features_of(words: set[str]) -> set[str]:
    """The words, and their beginnings marked with an asterisk."""
    return words | {f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) >= n}


def swapped(words: set[str]) -> set[str]:
    """The words with every group name exchanged for the next of its kind."""
    return {_OTHERS.get(w, w) for w in words}


class ToxicityModel:
    """Weights of features, and a start value that an empty text gets."""

    def __init__(self, features: list[str], weights: np.ndarray, start: float):
        self.weights, self.start = dict(zip(features, weights.tolist(), strict=True)), start

    def score(self, text: str | None) -> float:
        """Chance, from 0 to 1, that a text is toxic."""
        found = features_of(words_in(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.start - sum(self.weights[f] for f in sorted(found)))))


class FeatureRows:
    """Which features each text has, as lists of places; only ``BLOCK_ROWS`` texts are a dense matrix at a time."""

    def __init__(self, lists: pa.ListArray, features: int):
        self.places, self.ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        self.features = features

    def dense(self, rows: np.ndarray, start: float) -> np.ndarray:
        """Ones where a text has a feature, and ``start`` in a last column."""
        out = np.zeros((len(rows), self.features + 1), np.float32)
        counts = self.ends[rows + 1] - self.ends[rows]
        at = np.repeat(self.ends[rows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        out[np.repeat(np.arange(len(rows)), counts), self.places[at]] = 1
        out[:, -1] = start
        return out


def fit_logistic(own: FeatureRows, y: np.ndarray, copies: FeatureRows, copied: np.ndarray, ridge: float, penalty: float) -> np.ndarray:
    """Newton's method on the logistic loss, with ``penalty`` on the score change between a text and its copy.

    ``copied`` names the texts that have a copy. The last weight is the start
    value, which is not shrunk.
    """

    def blocks(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[at : at + BLOCK_ROWS] for at in range(0, len(rows), BLOCK_ROWS)]

    fixed = ridge * np.eye(own.features + 1)
    fixed[-1, -1] = 1e-6
    for rows in blocks(copied):
        change = copies.dense(rows, 0) - own.dense(rows, 0)
        fixed += penalty * (change.T @ change)
    weights = np.zeros(own.features + 1)
    for _ in range(25):
        slope, bend = fixed @ weights, fixed.copy()
        for rows in blocks(np.arange(len(y))):
            x = own.dense(rows, 1)
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (chance - y[rows])
            bend += (x * (chance * (1 - chance))[:, None].astype(x.dtype)).T @ x
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fits the classifier on up to ``MOST_LABELLED`` documents, picked by a hash of their ids.

    Labels without a value or document are ignored; a document labelled twice
    is toxic if any label says so, and repeated rows of it each count. Without
    labels, as with an empty table, every text scores one half.
    """
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def emit() -> pa.RecordBatch:
            names = sorted(counts[0].keys() | counts[1].keys())
            columns = [pa.array(names, pa.string()), *[pa.array([c[n] for n in names], pa.int64()) for c in counts]]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["feature", "clean", "bad"])

        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic > 0].update(features_of(words_in(text)))
                if len(counts[0]) + len(counts[1]) > COUNTED_FEATURES:
                    yield emit()
        yield emit()

    sizes = {bool(r["bad"]): r["count"] for r in texts.groupBy((F.col("toxic") > 0).alias("bad")).count().collect()}
    clean, bad = (float(sizes.get(k, 0)) for k in (False, True))
    if not clean or not bad:
        return ToxicityModel([], np.empty(0), 0.0 if clean == bad else (5.0 if bad else -5.0))
    seen = F.col("clean") + F.col("bad")
    surplus = F.col("bad") - seen * bad / (clean + bad)
    chi = surplus * surplus / (seen * (clean * bad / (clean + bad) ** 2)) / (1 - seen / (clean + bad + 1))
    counted = map_batches(texts, count, "feature string, clean bigint, bad bigint")
    best = (
        counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
        .filter((seen >= 3) & (chi >= LEAST_CHI_SQUARE)).orderBy(chi.desc(), "feature").limit(MOST_FEATURES).collect()
    )
    features = [r["feature"] for r in best]
    places = {f: i for i, f in enumerate(features)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_in(text)
                other = swapped(words)
                own, copy = (sorted(places[f] for f in features_of(w) & places.keys()) for w in (words, other))
                rows.append((int(toxic > 0), own, copy if other != words else None))
            kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "own", "copy"])

    rows = map_batches(texts, encode, "toxic int, own array<int>, copy array<int>").toArrow().combine_chunks()
    toxic, own, copy = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns)
    copied = np.flatnonzero(copy.is_valid().to_numpy(zero_copy_only=False))
    parts = [FeatureRows(lists, len(features)) for lists in (own, copy)]
    weights = fit_logistic(parts[0], toxic.to_numpy(), parts[1], copied, RIDGE, penalty)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row's whole text; null and empty texts get the start value's score."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [held.value.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    held, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([held.value.score(t) < threshold for t in batch.column(text).to_pylist()], pa.bool_()))

    return map_batches(docs, clean, docs.schema)


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a classifier that learns from three of four folds."""
    docs, labels = read_raw(spark, root, "documents"), read_raw(spark, root, "labels")
    model = train_toxicity(docs, labels.filter(fold(F.col("doc_id"), 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
