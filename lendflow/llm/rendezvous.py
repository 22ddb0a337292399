"""Shards chosen by weighted rendezvous hashing of a stable record key.

Every shard draws a score from a hash of (key, shard), scaled by the shard's
weight, and the best score wins. A new shard can only win keys for itself, so
growing from n to n + 1 shards moves about one key in n + 1 and no key between
old shards. The key and the weights alone decide: no state, no lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.sources.parquet import read_raw

SLOT_BUCKET_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0 to n-1 of a key; a shard's share follows its weight, which must be positive.

    A null key is hashed like any other value, so all null keys share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(i).alias("shard")) for i, w in enumerate(weights)])

    def score(s: Column) -> Column:
        # 53 hash bits as a number inside (0, 1); -ln of it is an exponential draw.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + 0.5) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, score))["shard"]


def gapless_slots(df: DataFrame, shard: str, order: Sequence[str], bucket_rows: int = SLOT_BUCKET_ROWS) -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2, ... within each shard.

    Rows are numbered inside hash buckets of about ``bucket_rows`` rows, and
    each bucket starts where the one before ends, so no task sorts a whole
    shard. ``order`` decides both; rows equal in all of it are interchangeable.
    """
    shards_rows = df.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, -(-shards_rows // bucket_rows))
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(shard, "__bucket").count()
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(*order))
    return (
        dealt.withColumn("__number", number)
        .join(starts, [shard, "__bucket"])
        .withColumn("slot", F.col("__start") + F.col("__number") - 1)
        .drop("__bucket", "__number", "__start")
    )


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, slot and size of every document, and its shard if one more is added.

    ``size`` is the UTF-8 length of the text plus 16 bytes of record overhead;
    a null text counts as empty. Rows with the same ``doc_id`` share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    slotted = gapless_slots(rows, "shard", ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over 40 shards."""
    return shard_documents(read_raw(spark, root, "documents"))
