"""Rejects documents whose n-gram perplexity lies outside their language's band.

A modified Kneser-Ney model of byte n-grams is counted by Spark over all
documents. Grams seen fewer than ``LEAST_COUNT`` times are left to the shorter
ones, whatever the size of the corpus, and their chances pass to these. A model
too large to be broadcast at once is broadcast in parts, each in a pass of its
own over the texts. A document's perplexity per letter or digit is compared
with the band of its language: text far above it is noise or spends
its surprise on symbols, far below it is repetition or boilerplate. Bands are
the median plus and minus a multiple of the median deviation, so a language
without odd documents loses none. Near copies count once in the model and in
the bands, so a text copied many times does not become the measure of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.byte_model import PAIRS, BackoffModel, context_of, count_grams, last_bytes
from lendflow.llm.encode import utf8
from lendflow.llm.near_duplicates import near_duplicates, one_per_group
from lendflow.llm.words import chunks, hash_words, windows
from lendflow.sources.parquet import new_workspace, read_raw

ORDER = 5
LEAST_COUNT = 4  # occurrences of a gram or context that is held
MOST_GRAMS = 4_000_000  # of a part of the model
BAND_WIDTH = 6.0  # median deviations on either side
SHORT_BYTES = 2000  # bands widen for texts shorter than this
LEAST_DEVIATION = 0.004
UPPER_HALF = 0.5001  # of an even number of deviations the larger middle one, so two texts are in each other's band

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_BLANK_OR_CONTINUATION = bytes([0x20, *range(0x09, 0x0E)]) + _CONTINUATION
_NOT_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalnum()) + _CONTINUATION


def kneser_ney(grams: DataFrame, place: str, order: int = ORDER) -> Iterator[BackoffModel]:
    """Interpolated modified Kneser-Ney estimates from counts of grams of ``order`` bytes, in parts.

    Shorter grams count by how many different bytes precede them, and the three
    discounts of each level follow from its counts of counts. ``seen`` is how
    often a gram occurs, and decides alone whether it is held. What the held
    grams of a context leave of its chances, by discounts or because others are
    not held, goes to the shorter grams. The tables are kept below ``place``.
    """
    spark, discounts = grams.sparkSession, {}
    grams = grams.withColumn("seen", F.col("c"))
    often = F.col("seen") >= LEAST_COUNT
    for n in range(order, 0, -1):
        n1, n2, n3, n4 = (float(x or 0) for x in grams.agg(*[F.count_if(F.col("c") == k) for k in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2) if n1 and n2 and n3 and n4 else 0.5
        found = [k - (k + 1) * y * b / a if y != 0.5 else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discounts[n] = np.clip(found, 0.05, None)
        contexts = grams.groupBy(context_of(F.col("gram")).alias("gram")).agg(F.sum("c").alias("c"), F.max("seen").alias("seen"))
        pair = last_bytes(context_of(F.col("gram")), 2)
        grams.filter(often).select("gram", "c", pair.alias("pair")).write.parquet(f"{place}/grams{n}")
        contexts.filter(often).withColumn("pair", last_bytes(F.col("gram"), 2)).write.parquet(f"{place}/contexts{n}")
        grams = grams.groupBy(last_bytes(F.col("gram"), n - 1).alias("gram")).agg(F.count("*").alias("c"), F.sum("seen").alias("seen"))

    longer = spark.read.parquet(*[f"{place}/grams{n}" for n in range(min(3, order), order + 1)])
    sizes = longer.groupBy("pair").count().orderBy("pair").toArrow()
    part = np.cumsum(sizes.column("count").to_numpy()) // MOST_GRAMS
    begins = sizes.column("pair").to_numpy()[1:][part[1:] != part[:-1]].tolist()
    for pairs in zip([0, *begins], [*begins, PAIRS], strict=True):
        yield _part(spark, place, discounts, pairs)


def _part(spark: SparkSession, place: str, discounts: dict[int, np.ndarray], pairs: tuple[int, int]) -> BackoffModel:
    """The part of the model for bytes after ``pairs``; grams of one and two bytes are in every part."""
    model = BackoffModel(pairs)
    for n in sorted(discounts):
        own = F.col("pair").between(pairs[0], pairs[1] - 1) if n > 2 else F.lit(True)
        held, contexts = (spark.read.parquet(f"{place}/{kind}{n}").filter(own).toArrow() for kind in ("grams", "contexts"))
        gram, c = (held.column(x).to_numpy() for x in ("gram", "c"))
        context, totals = (contexts.column(x).to_numpy() for x in ("gram", "c"))
        by_key = np.argsort(context)
        at = by_key[np.searchsorted(context, gram >> 8, sorter=by_key)] if len(gram) else np.empty(0, int)
        own = (c - discounts[n][np.minimum(c, 3) - 1]) / totals[at]
        left = 1 - np.bincount(at, own, minlength=len(context))
        model.add_level(gram, own + left[at] * model.shorter(gram), context, left)
    return model


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside runs of ``size`` words that occur twice or more."""
    runs = windows(words, size) if len(words) >= size else words[:0]
    if len(np.unique(runs)) == len(runs):
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, log_perplexity double"
)


def measure_texts(docs: DataFrame, held: Broadcast[BackoffModel], keys: list[str]) -> DataFrame:
    """Word, symbol and repetition counts and the log10 perplexity per letter of each text, beside ``keys``."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in chunks(utf8(batch.column(len(keys)))):
                words, first = hash_words(texts)
                likelihoods = held.value.texts(texts)
                for k, text in enumerate(texts):
                    own = words[first[k] : first[k + 1]]
                    rows.append((
                        len(own),
                        len(text.translate(None, _BLANK_OR_CONTINUATION)),
                        len(text) - len(text.translate(None, SYMBOLS)),
                        repeated_lines(text),
                        repeated_words(own),
                        len(text),
                        -likelihoods[k] / (len(text.translate(None, _NOT_LETTERS)) + 1),
                    ))
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *columns], [*keys, *names])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keys).schema)
    return map_batches(docs.select(*keys, "text"), measure, f"{fields}, {MEASURES}")


def further_perplexity(docs: DataFrame, held: Broadcast[BackoffModel]) -> DataFrame:
    """``(text_key, further)``: what a further part of the model adds to the log10 perplexity per letter of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            further = []
            for texts in chunks(utf8(batch.column(1))):
                letters = np.array([len(t.translate(None, _NOT_LETTERS)) for t in texts])
                further.append(-held.value.texts(texts) / (letters + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.empty(0), *further]))], ["text_key", "further"])

    measured = map_batches(docs.select("text_key", "text"), measure, "text_key bigint, further double")
    return measured.groupBy("text_key").agg(F.min("further").alias("further"))


def measure_in_parts(docs: DataFrame, models: Iterator[BackoffModel], keys: list[str], place: str) -> DataFrame:
    """``measure_texts`` by a model in parts, one pass over the texts for each; ``text_key`` is among ``keys``.

    Executors let go of each part once what it measured is written.
    """
    spark, others = docs.sparkSession, []
    for number, model in enumerate(models):
        held = spark.sparkContext.broadcast(model)
        if number:
            others.append(f"{place}/further{number}")
            further_perplexity(docs, held).write.parquet(others[-1])
        else:
            measure_texts(docs, held, keys).write.parquet(f"{place}/measures")
        held.destroy()
    measured = spark.read.parquet(f"{place}/measures")
    if not others:
        return measured
    further = spark.read.parquet(*others).groupBy("text_key").agg(F.sum("further").alias("further"))
    return (
        measured.join(further, "text_key").withColumn("log_perplexity", F.col("log_perplexity") + F.col("further"))
        .select(measured.columns)
    )


def language_bands(usable: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, middle, spread)`` of the measured texts, each group of near copies counted once in its language.

    A group stands at one of its texts, and deviates as far as the farthest.
    """
    texts = usable.groupBy("lang", "text_key").agg(F.min("log_perplexity").alias("level"))
    grouped = (
        texts.join(groups.select("text_key", "group_key").distinct(), "text_key").groupBy("lang", "group_key")
        .agg(F.min_by("level", "text_key").alias("level"), F.min("level").alias("lowest"), F.max("level").alias("highest"))
    )
    middle = grouped.groupBy("lang").agg(F.percentile_approx("level", 0.5).alias("middle"))
    away = F.greatest(F.col("highest") - F.col("middle"), F.col("middle") - F.col("lowest"))
    return (
        grouped.alias("g").join(F.broadcast(middle).alias("b"), F.col("g.lang").eqNullSafe(F.col("b.lang"))).groupBy("b.lang")
        .agg(F.first("middle").alias("middle"), F.percentile_approx(away, UPPER_HALF).alias("spread"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under ten words, or over a fifth of the words repeated in
    runs. ``kept``: neither that nor a perplexity outside the language's band.
    A null text has no words and fails; a null language has a band of its own.
    Repeated rows get the same verdict and count once in the model. An empty
    table gives no rows. ``text_key`` tells texts of equal ids apart.
    """
    spark = docs.sparkSession
    place = new_workspace(spark, "perplexity")
    near_duplicates(docs).select("doc_id", "text_key", "group_key").write.parquet(f"{place}/groups")
    groups = spark.read.parquet(f"{place}/groups")
    count_grams(one_per_group(docs.select("doc_id", "text"), groups).select("text"), ORDER, bytes).write.parquet(f"{place}/grams")
    models = kneser_ney(spark.read.parquet(f"{place}/grams"), f"{place}/model")
    keyed = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "text")
    measured = measure_in_parts(keyed, models, ["doc_id", "lang", "text_key"], place).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    spread = language_bands(measured.filter(~F.col("base_failed")), groups)
    own_language = F.col("m.lang").eqNullSafe(F.col("b.lang"))
    short = F.sqrt(1 + F.lit(float(SHORT_BYTES)) / F.greatest(F.col("n_bytes"), F.lit(1)))
    width = BAND_WIDTH * F.greatest(F.col("spread"), F.lit(LEAST_DEVIATION)) * short
    return (
        measured.alias("m").join(spread.alias("b"), own_language, "left")
        .select("m.*", (F.col("middle") - width).alias("lower_band"), (F.col("middle") + width).alias("upper_band"))
        .withColumn("kept", ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lower_band"), F.col("upper_band")))
    )


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_quality(read_raw(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "n_bytes", "log_perplexity", "lower_band", "upper_band",
    )
