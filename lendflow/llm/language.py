"""Names the language of each word with a linear-chain conditional random field.

Texts may switch languages, so words are labelled one by one: the letters at a
word's ends, the n-grams inside it and the word itself give each language a
score, and learned transitions say how likely a switch is. Forward-backward
sums give each word's chances; a document's language is the one with most of
its words' chances. Chains run over spans of at most ``SPAN_WORDS`` words, all
spans of a batch side by side.

Training sees the whole texts of a bounded number of documents per language
(``DOCS_PER_LANGUAGE``) and joins pieces of them into texts that switch
languages. All languages are
learnt. Where they are many, each epoch deals them anew into groups that learn
to tell their own languages apart, so that only one group's texts are in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.folds import fold
from lendflow.llm.words import CHUNK_BYTES, chunks
from lendflow.sources.parquet import new_workspace, read_raw

SPAN_WORDS = 64
DOCS_PER_LANGUAGE = 300
GROUP_LANGUAGES = 32  # told apart at once in training
TABLE_BITS = 18
MOST_WEIGHTS = 1 << 25  # the feature table has fewer rows where languages are many
GRAMS = (1, 2, 3, 4)
EPOCHS = 8
BATCH_SPANS = 192
BLOCK_WORDS = 20_000  # words of the sample whose features are found at once
CACHED_WORDS = 400_000
CACHED_SCORES = 40_000_000
UNKNOWN = "und"

# Every ASCII byte that is no letter separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and of bytes beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and where each word's features begin.

    Features are byte n-grams of the word with a blank at either end, so those
    at the ends are its affixes, and the whole word.
    """
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    letter = data != 0x20
    starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    sizes = ends - starts + 1  # with both blanks
    codes, mask = np.zeros(len(data), np.uint32), np.uint32((1 << TABLE_BITS) - 1)
    parts, owners = [], []
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    word = np.repeat(np.arange(len(starts)), sizes)
    left = np.repeat(ends, sizes) - places  # bytes after this one, up to the closing blank
    for n in range(1, max(GRAMS) + 1):
        codes[: len(data) - n + 1] = codes[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(1)
        if n in GRAMS:
            inside = left >= n - 1
            parts.append((codes[places[inside]] * np.uint32(0x9E3779B1) >> np.uint32(5)) + np.uint32(n))
            owners.append(word[inside])
    powers = np.cumprod(np.full(256, 0x01000193, np.uint32), dtype=np.uint32)
    spelled = data[places].astype(np.uint32) * powers[np.minimum(left, 255)]
    parts.append(np.add.reduceat(spelled, np.cumsum(sizes) - sizes) * np.uint32(0x85EBCA6B) >> np.uint32(3) if len(starts) else spelled)
    owners.append(np.arange(len(starts)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(parts)[order] & mask, np.searchsorted(owner[order], np.arange(len(starts)))


def chances(scores: np.ndarray, moves: np.ndarray, filled: np.ndarray, count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label for each word of many spans, and, if asked for, the sum of chances of each pair of neighbours.

    ``scores`` is (spans, words, labels); ``filled`` marks the words that exist,
    which come first in their span.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~filled] = 1
    step = np.exp(moves)
    length, labels = scores.shape[1:]
    before, after = np.empty_like(local), np.ones_like(local)
    before[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        before[:, t] = before[:, t - 1] @ step * local[:, t]
        before[:, t] /= before[:, t].sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(length - 1, 0, -1):
        ahead = local[:, t] * after[:, t]
        here = filled[:, t]
        if count_pairs:
            left, right = before[here, t - 1], ahead[here]
            pairs += step * ((left / (left @ step * right).sum(axis=1, keepdims=True)).T @ right)
        after[:, t - 1] = np.where(here[:, None], ahead @ step.T, 1)
        after[:, t - 1] /= after[:, t - 1].sum(axis=1, keepdims=True)
    both = before * after
    return both / both.sum(axis=2, keepdims=True), pairs


def word_scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    if not len(first):
        return np.empty((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[features & np.uint32(len(weights) - 1)], first, axis=0)


class Sample:
    """Labels of all words of texts of one language each, and the features of every distinct word."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        places: dict[bytes, int] = {}
        words = [np.array([places.setdefault(w, len(places)) for w in words_of(t)], np.int64) for t in texts]
        distinct = list(places)
        blocks = [word_features(distinct[k : k + BLOCK_WORDS]) for k in range(0, len(distinct), BLOCK_WORDS)] or [word_features([])]
        self.features = np.concatenate([features for features, _ in blocks])
        sizes = [np.diff(first, append=len(features)) for features, first in blocks]
        self.ends = np.append(0, np.cumsum(np.concatenate(sizes)))
        self.words = np.concatenate(words)
        self.known = np.repeat(labels, [len(own) for own in words])


def learn(
    sample: Sample, weights: np.ndarray, power: np.ndarray, moves: np.ndarray, move_power: np.ndarray, random: np.random.Generator
) -> None:
    """One pass over the sample, cut into pieces and joined at random; changes the arrays in place."""
    features, words, known, ends = sample.features, sample.words, sample.known, sample.ends
    piece = SPAN_WORDS // 4
    pieces = np.arange(len(known) // piece * piece).reshape(-1, piece)
    # Three in four pieces keep their place, so that most neighbours share a language.
    order = np.arange(len(pieces))
    moved = np.flatnonzero(random.random(len(order)) < 0.25)
    order[moved] = random.permutation(moved)
    spans = pieces[order[: len(order) // 4 * 4]].reshape(-1, SPAN_WORDS)
    for batch in np.array_split(random.permutation(len(spans)), max(1, len(spans) // BATCH_SPANS)):
        if not len(batch):
            continue
        places = spans[batch].ravel()
        own = words[places]
        counts = ends[own + 1] - ends[own]
        starts = np.cumsum(counts) - counts
        used = features[np.repeat(ends[own] - starts, counts) + np.arange(counts.sum())] & np.uint32(len(weights) - 1)
        scores = word_scores(weights, used, starts).reshape(len(batch), SPAN_WORDS, -1)
        chance, pairs = chances(scores, moves, np.ones(scores.shape[:2], bool), True)
        truth = known[places].reshape(len(batch), SPAN_WORDS)
        error = -chance
        np.put_along_axis(error, truth[..., None], 1 + np.take_along_axis(error, truth[..., None], 2), 2)
        error = np.repeat(error.reshape(len(own), -1), counts, axis=0)
        for label in range(weights.shape[1]):
            slope = np.bincount(used, error[:, label], minlength=len(weights)).astype(np.float32)
            power[:, label] += slope**2
            weights[:, label] += 0.1 * slope / np.sqrt(power[:, label])
        seen = np.zeros_like(pairs)
        np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        move_power += (seen - pairs) ** 2
        moves += 0.1 * (seen - pairs) / np.sqrt(move_power)


class LanguageModel:
    """Feature weights and transitions of the field."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        bits = min(TABLE_BITS, max(1, (MOST_WEIGHTS // len(languages)).bit_length() - 1))
        self.weights = np.zeros((1 << bits, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))
        self.places: dict[bytes, int] = {}  # rows of known words in ``known``
        self.known = np.empty((0, len(languages)), np.float32)

    def scores_of(self, words: list[bytes]) -> np.ndarray:
        """Score of each language for each word; words seen before are remembered, up to a limit."""
        new = list(set(words) - self.places.keys())
        if len(self.places) + len(new) > min(CACHED_WORDS, CACHED_SCORES // len(self.languages)):
            self.places, self.known, new = {}, self.known[:0], list(set(words))
        if new:
            self.places.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.known = np.concatenate((self.known, word_scores(self.weights, *word_features(new))))
        return self.known[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def fit(self, texts_of: Callable[[np.ndarray], tuple[list[bytes], list[int]]]) -> None:
        """Learns from texts of one language each, which ``texts_of`` returns with their labels for a group of labels."""
        random, deal = np.random.default_rng(1), np.random.default_rng(2)
        power, move_power = np.full_like(self.weights, 1e-3), np.full_like(self.moves, 1.0)
        met = np.zeros(self.moves.shape, bool)
        n_groups, sample = -(-len(self.languages) // GROUP_LANGUAGES), None
        for _ in range(EPOCHS):
            for group in map(np.sort, np.array_split(deal.permutation(len(self.languages)), n_groups)):
                if sample is None or n_groups > 1:
                    texts, labels = texts_of(group)
                    sample = Sample(texts, np.searchsorted(group, labels))
                pairs = np.ix_(group, group)
                state = self.weights[:, group], power[:, group], self.moves[pairs], move_power[pairs]
                learn(sample, *state, random)
                self.weights[:, group], power[:, group], self.moves[pairs], move_power[pairs] = state
                met[pairs] = True
        if not met.all():  # languages that shared no group switch as often as others do
            self.moves[~met] = self.moves[met & ~np.eye(len(met), dtype=bool)].mean()

    def label_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each language for every word, and where each text's words begin."""
        lists = [words_of(t) for t in texts]
        scores = self.scores_of([w for own in lists for w in own])
        sizes = np.array([len(own) for own in lists])
        words = np.append(0, np.cumsum(sizes))
        spans = -(-sizes // SPAN_WORDS)
        inside = np.arange(len(scores)) - np.repeat(words[:-1], sizes)
        row = np.repeat(np.cumsum(spans) - spans, sizes) + inside // SPAN_WORDS
        table = np.zeros((spans.sum(), SPAN_WORDS, len(self.languages)))
        filled = np.zeros(table.shape[:2], bool)
        table[row, inside % SPAN_WORDS] = scores
        filled[row, inside % SPAN_WORDS] = True
        for part in np.array_split(np.arange(len(table)), -(-table.size // CACHED_SCORES)) if len(table) else []:
            table[part] = chances(table[part], self.moves, filled[part])[0]
        return table[row, inside % SPAN_WORDS], words


def train_language(docs: DataFrame) -> LanguageModel | None:
    """Learns all languages named in ``lang``, from about ``DOCS_PER_LANGUAGE`` documents each, picked by hash.

    Repeated rows are picked together. None without a labelled text, as with an
    empty table.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    picked = labelled.join(F.broadcast(sizes), "lang").filter(draw * F.col("count") < DOCS_PER_LANGUAGE)
    place = new_workspace(docs.sparkSession, "language")
    picked.select("lang", "text", draw.alias("draw")).write.parquet(place)
    sample = docs.sparkSession.read.parquet(place)
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        return None
    label_of = {lang: k for k, lang in enumerate(languages)}

    def texts_of(group: np.ndarray) -> tuple[list[bytes], list[int]]:
        rows = sample.filter(F.col("lang").isin([languages[k] for k in group])).orderBy("draw").collect()
        return [r["text"].lower().encode() for r in rows], [label_of[r["lang"]] for r in rows]

    model = LanguageModel(languages)
    model.fit(texts_of)
    return model


def detect_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)``: each document's main language and its share of the words' chances.

    Texts that are null or have no letter are ``und`` with score 0. Ties go to
    the language first in alphabetical order.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            lowered = [t.lower() if t else "" for t in batch.column(1).to_pylist()]
            lettered = [model is not None and any(map(str.isalpha, t)) for t in lowered]
            found: list[tuple[str, float]] = []
            size = CHUNK_BYTES if model is None else CHUNK_BYTES * GROUP_LANGUAGES // max(GROUP_LANGUAGES, len(model.languages))
            for texts in chunks([t.encode() for t in lowered], size):
                if model is None:
                    found += [(UNKNOWN, 0.0)] * len(texts)
                    continue
                chance, words = model.label_texts(texts)
                sums = np.concatenate((np.zeros((1, len(model.languages))), np.cumsum(chance, axis=0)))
                share = (sums[words[1:]] - sums[words[:-1]]) / np.maximum(np.diff(words), 1)[:, None]
                best = share.argmax(axis=1)
                found += [(model.languages[b], float(min(1, max(0, s[b])))) for b, s in zip(best, share, strict=True)]
            found = [f if letters else (UNKNOWN, 0.0) for f, letters in zip(found, lettered, strict=True)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), detect, "doc_id bigint, lang_pred string, score double")


def run_detect_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learnt from two of three folds."""
    docs = read_raw(spark, root, "documents")
    model = train_language(docs.select("doc_id", "text", "lang").filter(fold(F.col("doc_id"), 3) != 1))
    return detect_language(docs, model).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
