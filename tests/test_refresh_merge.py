"""Whole-lake curation, sample publishing and batch merges."""

from __future__ import annotations

from lendflow.operators.merge import insert_new_keys, latest_versions, read_batches
from lendflow.plans import curate, refresh
from lendflow.sources.tables import CURATED_NAMES, RAW_TABLES
from tests.compare import duck_rows

CURATE_ALL_COUNTS_SQL = refresh.CURATE_ALL_TABLES_SQL


def test_curate_all_tables_twice_gives_same_tables(spark, sf001, scratch):
    first = sorted(tuple(r) for r in refresh.curate_all_tables(spark, sf001, scratch).collect())
    _, expected = duck_rows(sf001, CURATE_ALL_COUNTS_SQL)
    assert first == sorted(expected)
    payments_once = spark.read.parquet(f"{scratch}/curated/prestamos_pagos").collect()
    second = sorted(tuple(r) for r in refresh.curate_all_tables(spark, sf001, scratch).collect())
    assert second == first
    payments_twice = spark.read.parquet(f"{scratch}/curated/prestamos_pagos").collect()
    assert sorted(payments_once, key=repr) == sorted(payments_twice, key=repr)
    for t in RAW_TABLES:
        sample = spark.read.option("header", True).csv(f"{scratch}/samples/{CURATED_NAMES[t]}")
        assert sample.count() == 10


def test_publish_samples_is_subset_of_table(spark, sf001, scratch):
    sample = refresh.run_publish_samples(spark, sf001, scratch)
    rows = sample.collect()
    assert len(rows) == 10
    table = {tuple(r) for r in curate.run_clean_payments(spark, sf001).collect()}
    assert all(tuple(r) in table for r in rows)


def test_insert_new_keys_is_idempotent(spark, scratch):
    table = f"{scratch}/t"
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k long, v string")
    insert_new_keys(table, a, 1, ["k"])
    insert_new_keys(table, b, 2, ["k"])
    insert_new_keys(table, b, 2, ["k"])
    insert_new_keys(table, a, 1, ["k"])
    got = sorted(tuple(r) for r in read_batches(spark, table).select("k", "v").collect())
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_latest_versions_prefers_newest_batch(spark, scratch):
    from lendflow.operators.merge import append_versions

    table = f"{scratch}/v"
    append_versions(table, spark.createDataFrame([(1, "old"), (2, "same")], "k long, v string"), 1)
    append_versions(table, spark.createDataFrame([(1, "new"), (3, "added")], "k long, v string"), 2)
    append_versions(table, spark.createDataFrame([(1, "new"), (3, "added")], "k long, v string"), 2)
    got = sorted(tuple(r) for r in latest_versions(spark, table, ["k"]).collect())
    assert got == [(1, "new"), (2, "same"), (3, "added")]


def test_payment_merge_keeps_slips_by_month_of_arrival(spark, scratch):
    """Made-up slips: folio 1 is delivered again later, together with a new slip of its month."""
    import datetime as dt

    from lendflow.plans.merges import merge_payment_batch, merged_payments
    from lendflow.sources.tables import RAW_SCHEMAS

    def slips(*rows):
        full = [(folio, "2019-01-01", 5.0, "[3]", "cajero", dt.datetime(2019, month, 2)) for folio, month in rows]
        return spark.createDataFrame(full, RAW_SCHEMAS["pagos"])

    table = f"{scratch}/payments"
    merge_payment_batch(table, slips((1, 1), (2, 2)), 1)
    february = spark.read.parquet(f"{table}/batch=1").filter("folio = 2").inputFiles()[0]
    assert "arrival_month=2019-02-01" in february
    for _ in range(2):
        merge_payment_batch(table, slips((1, 1), (3, 1)), 2)
    assert sorted(r.folio for r in merged_payments(spark, table).collect()) == [1, 2, 3]
    assert [r.folio for r in spark.read.parquet(f"{table}/batch=2").collect()] == [3]
