"""Rendezvous shards, and the pipeline's stages one after another."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

import corpus_pipeline
from lendflow.llm import rendezvous
from tests.llm.corpora import odd_rows, table, words


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = [*odd_rows(), *[(k, f"text {k}") for k in range(10, 4000)]]
    got = rendezvous.shard_documents(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 16, crc32((r[1] or "").encode())) for r in rows
    )
    assert all(r.grown_shard in (r.shard, 40) for r in got)
    assert 40 < sum(r.grown_shard == 40 for r in got) < 160
    shard_rows = Counter(r.shard for r in got)
    assert min(shard_rows.values()) > 50
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in shard_rows.items() for k in range(n)}


def test_slots_are_gapless_over_many_buckets(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("shard"))
    got = rendezvous.gapless_slots(df, "shard", ["id"], bucket_rows=20).collect()
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s in range(3) for k in range(334 if s == 0 else 333)}


def test_weights_set_shares(spark):
    shard = rendezvous.rendezvous_shard(F.col("id"), [1.0, 3.0])
    assert 7100 < spark.range(10_000).filter(shard == 1).count() < 7900


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    passage = words(77, 40)
    rows = [(k, " ".join(words(k, 120)), "aa") for k in range(100, 180)]
    rows += [(300, rows[0][1], "aa"), (301, " ".join([*words(301, 60), "moron", *words(302, 60)]), "aa"), (302, " ".join(passage), "aa")]
    toxic = [(400 + k, " ".join([*words(k, 50), "moron", *words(k + 50, 50)]), "aa") for k in range(20)]
    documents = table(spark, [*rows, *toxic, *odd_rows()])
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], 0) for r in rows[:80]] + [(r[0], 1) for r in toxic]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert {r[0] for r in rows[:80]} <= kept
    assert kept & {300, 301, 302, *[r[0] for r in toxic], 1, 2, 3} == set()
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == kept
