"""Finds benchmark passages inside documents with a prefix-filtered set join.

Each benchmark item is cut into windows of 13 consecutive words; a shorter item
is one window. A document contains a window only if it contains the window's
rarest word, so that one word is the whole join prefix: documents meet windows
on it alone. The word's place in the window then fixes where the window would
begin, which bounds position and length, and the words there are compared
exactly. Benchmark windows are joined in blocks of a checked size, each small
enough to broadcast, so documents are never shuffled for the search.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.joins import broadcast_if_small
from lendflow.sources.parquet import cut_lineage, read_raw

WINDOW_WORDS = 13
BLOCK_WINDOWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, a-z and characters beyond ASCII, with A-Z lower-cased; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``(words, items)``: each distinct window of the benchmark and the ids, as text, of the items that have it.

    Items without words have no window. An item without an id counts as a
    passage but is not listed.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW_WORDS + 1, F.lit(1)))
    cut = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, WINDOW_WORDS))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def window_prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with ``anchor``, the word of each that is rarest in the documents, and ``place``, where it stands."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    spoken = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    frequency = spoken.join(broadcast_if_small(vocabulary), "word", "left_semi").groupBy("word").count()
    placed = windows.select("words", F.posexplode("words").alias("place", "anchor"))
    rarest = (
        placed.join(frequency.withColumnRenamed("word", "anchor"), "anchor", "left").groupBy("words")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "anchor", "place")).alias("rarest"))
    )
    return windows.join(rarest, "words").select("words", "items", "rarest.anchor", "rarest.place")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items found in every document, one row per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window;
    ``contaminated`` means that there are some and that they make up a twentieth
    of the document or more. ``text_key`` tells texts of equal ids apart.
    """
    windows = cut_lineage(window_prefixes(item_windows(benchmark), docs))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    # Every document ends in an empty word that meets an empty window: its row survives without a hit.
    none = docs.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("words"), F.array().cast("array<string>").alias("items"),
        F.lit("").alias("anchor"), F.lit(0).alias("place"),
    )
    spoken = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.concat(words_of(F.col("text")), F.array(F.lit(""))).alias("all")
    ).select("doc_id", "text_key", "all", F.posexplode("all").alias("at", "anchor"))

    def search(block: DataFrame) -> DataFrame:
        begin = F.col("at") - F.col("place")
        fits = (begin >= 0) & (F.slice("all", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words"))
        return spoken.join(F.broadcast(block), "anchor").filter(fits).select(
            "doc_id", "text_key", F.when(F.col("anchor") == "", F.col("at")).alias("n_words"),
            F.when(F.col("anchor") != "", F.struct(begin.alias("begin"), (begin + F.size("words")).alias("end"))).alias("span"),
            "items",
        )

    found = search(windows.filter(F.pmod(F.hash("words"), F.lit(blocks)) == 0).unionByName(none))
    for k in range(1, blocks):
        found = found.unionByName(search(windows.filter(F.pmod(F.hash("words"), F.lit(blocks)) == k)))

    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(span["end"] - F.greatest(span["begin"], done["end"]), F.lit(0))).alias("words"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
    )["words"]
    return (
        found.groupBy("doc_id", "text_key")
        .agg(F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
             F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "items")
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def run_find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """All documents checked against all benchmark items."""
    found = find_contamination(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
    listed = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
