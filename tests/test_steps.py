"""Single-step queries against their reference SQL."""

from __future__ import annotations

import pytest

from lendflow.plans import steps
from tests.compare import assert_same_rows

CASES = {
    "parquet_scan": (steps.parquet_scan, steps.PARQUET_SCAN_SQL),
    "parquet_sink": (steps.parquet_sink, steps.PARQUET_SINK_SQL),
    "csv_sample_sink": (steps.csv_sample_sink, steps.CSV_SAMPLE_SINK_SQL),
    "publish_table": (steps.publish_table, steps.PUBLISH_TABLE_SQL),
    "project_rename": (steps.project_rename, steps.PROJECT_RENAME_SQL),
    "uppercase_columns": (steps.uppercase_column_names, steps.UPPERCASE_COLUMN_NAMES_SQL),
    "map_columns": (steps.map_text_columns, steps.MAP_TEXT_COLUMNS_SQL),
    "filter_equals": (steps.filter_equals, steps.FILTER_EQUALS_SQL),
    "case_when": (steps.case_when, steps.CASE_WHEN_SQL),
    "lookup_join": (steps.lookup_join_banks, steps.LOOKUP_JOIN_SQL),
    "lookup_join_deduped": (steps.lookup_join_deduped, steps.LOOKUP_JOIN_DEDUPED_SQL),
    "fact_left_join": (steps.fact_left_join, steps.FACT_LEFT_JOIN_SQL),
    "group_min_max_avg": (steps.group_min_max_avg, steps.GROUP_MIN_MAX_AVG_SQL),
    "window_row_number": (steps.window_row_number, steps.WINDOW_ROW_NUMBER_SQL),
    "keep_first_per_key": (steps.keep_first_per_key, steps.KEEP_FIRST_PER_KEY_SQL),
    "limit_rows": (steps.top_payments, steps.TOP_PAYMENTS_SQL),
    "strip_chars": (steps.strip_brackets, steps.STRIP_BRACKETS_SQL),
    "repair_words": (steps.repaired_bank_names, steps.REPAIRED_BANK_NAMES_SQL),
    "fold_accents": (steps.fold_applicant_accents, steps.FOLD_APPLICANT_ACCENTS_SQL),
    "trim_spaces": (steps.trim_products, steps.TRIM_PRODUCTS_SQL),
    "strip_honorific": (steps.untitled_names, steps.UNTITLED_NAMES_SQL),
    "address_state": (steps.address_state, steps.ADDRESS_STATE_SQL),
    "address_street": (steps.address_street, steps.ADDRESS_STREET_SQL),
    "array_split_size": (steps.name_token_count, steps.NAME_TOKEN_COUNT_SQL),
    "array_element": (steps.name_first_last_token, steps.NAME_FIRST_LAST_TOKEN_SQL),
    "array_slice": (steps.name_tail_tokens, steps.NAME_TAIL_TOKENS_SQL),
    "array_concat_ws": (steps.name_tail_text, steps.NAME_TAIL_TEXT_SQL),
    "cast_int": (steps.requested_as_int, steps.REQUESTED_AS_INT_SQL),
    "cast_double": (steps.amount_as_double, steps.AMOUNT_AS_DOUBLE_SQL),
    "cast_float": (steps.rate_as_float, steps.RATE_AS_FLOAT_SQL),
    "parse_date": (steps.application_dates, steps.APPLICATION_DATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


def test_number_rows_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from lendflow.operators.windows import number_rows

    # One key with most rows, a NULL key and a small key.
    rows = [(1, i) for i in range(500)] + [(None, 3), (None, 1), (2, 7)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    got = number_rows(df, ["k"], [F.col("v").desc()], "n").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["k"], []).append((r["v"], r["n"]))
    assert sorted(by_key[1], key=lambda t: -t[0]) == [(499 - i, i + 1) for i in range(500)]
    assert sorted(by_key[None]) == [(1, 2), (3, 1)]
    assert by_key[2] == [(7, 1)]


def test_deduplicated_lookup_keeps_row_count(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        borrowers = spark.read.parquet(f"{root}/destinatarios.parquet").count()
        assert steps.lookup_join_deduped(spark, root).count() == borrowers


def test_title_removal_is_applied_once(spark):
    from lendflow.functions import strip_honorific

    df = spark.createDataFrame([("Dr. Lic. Ana",)], "v string")
    once = df.select(strip_honorific("v").alias("v"))
    twice = once.select(strip_honorific("v").alias("v"))
    assert once.first().v == "Lic. Ana"
    assert twice.first().v == "Ana"
