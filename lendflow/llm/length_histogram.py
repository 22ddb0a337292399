"""Exact histogram of encoded lengths that answers every context limit.

Documents are encoded once and only ``(length, documents)`` counts leave a
task. Sums over the histogram, from the longest length down, then give the
documents cut and the tokens kept for any context limit, without touching the
texts again. The histogram has at most one row per token of the longest
document, whatever the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import chunk_encoder, utf8, vocabulary_path
from lendflow.sources.parquet import read_raw


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """``(length, documents)``: how many documents have each encoded length.

    A null or empty text has length 0. Repeated rows count as often as they occur.
    """
    path = vocabulary_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = chunk_encoder(path), Counter()
        for batch in batches:
            lengths.update(len(encoder.text(t)) // 4 for t in utf8(batch.column(0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(lengths), pa.int64()), pa.array(list(lengths.values()), pa.int64())], ["length", "documents"]
        )

    counts = map_batches(docs.select(F.col(text)), count, "length bigint, documents bigint")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, read as a context limit.

    ``documents``: of exactly that length; ``documents_cut``: longer ones;
    ``documents_share``: share of documents that fit, so the smallest length
    with a share of at least q is the q-quantile; ``tokens``: tokens of the
    documents that fit; ``tokens_kept``: all tokens left when longer documents
    are cut at the limit; ``tokens_lost``: the rest.
    """
    longest_first = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.col("length") * F.col("documents")
    return (
        histogram.withColumn("documents_cut", F.coalesce(F.sum("documents").over(longest_first), F.lit(0)))
        .withColumn("__longer", F.coalesce(F.sum(size).over(longest_first), F.lit(0)))
        .withColumn("__documents", F.sum("documents").over(everything))
        .withColumn("__tokens", F.sum(size).over(everything))
        .select(
            F.col("length").alias("context_limit"),
            "documents",
            "documents_cut",
            ((F.col("__documents") - F.col("documents_cut")) / F.col("__documents")).alias("documents_share"),
            (F.col("__tokens") - F.col("__longer")).alias("tokens"),
            (F.col("__tokens") - F.col("__longer") + F.col("length") * F.col("documents_cut")).alias("tokens_kept"),
            (F.col("__longer") - F.col("length") * F.col("documents_cut")).alias("tokens_lost"),
        )
    )


def totals_at(limits: DataFrame, limit: int) -> DataFrame:
    """``(documents_cut, tokens_kept)`` when every document is cut at any ``limit``, listed or not."""
    shorter = F.col("context_limit") <= limit
    longer = F.coalesce(F.sum(F.when(~shorter, F.col("documents"))), F.lit(0))
    return limits.agg(
        longer.alias("documents_cut"),
        (F.coalesce(F.max(F.when(shorter, F.col("tokens"))), F.lit(0)) + limit * longer).alias("tokens_kept"),
    )


def run_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Context-limit table of all documents."""
    return context_limits(length_histogram(read_raw(spark, root, "documents")))
