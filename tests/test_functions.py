"""Column functions on edge-case vectors, with ANSI mode on and off, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.functions import (
    drop_last_segment,
    email_domain,
    fold_accents,
    last_segment,
    normalize_product,
    parse_date,
    parse_float,
    parse_int,
    parse_loan_id,
    person_key,
    repair_words,
    strip_chars,
    strip_honorific,
    to_int,
)
from lendflow.operators.windows import keep_first

FFFD = "�"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_chars(session):
    assert apply(session, lambda c: strip_chars(c, "'"), ["'007'", "'O'Higgins'", None]) == ["007", "OHiggins", None]
    assert apply(session, lambda c: strip_chars(c, "\n"), ["12\nSan", "12\r\nSan"]) == ["12San", "12\rSan"]


def test_brackets_then_int(session):
    assert apply(session, parse_loan_id, ["[42]", "[]", "[1, 2]", "[ 460]", "[+7]", "[99999999999]", None]) == [
        42, None, None, 460, 7, None, None]


def test_fold_accents(session):
    assert apply(session, fold_accents, ["Peñón", "Güémez", "ÁÈ", None]) == ["Peñon", "Güemez", "AÈ", None]


def test_repair_then_fold(session):
    values = [f"BAJ{FFFD}O", f"{FFFD}NICA {FFFD}NICA", f"UNI{FFFD}N", f"VALU{FFFD}", f"CONSULTOR{FFFD}A"]
    got = apply(session, lambda c: fold_accents(repair_words(c)), values)
    assert got == ["BAJIO", "UNICA UNICA", f"UNI{FFFD}N", "VALUE", "CONSULTORIA"]


def test_strip_honorific(session):
    assert apply(session, strip_honorific, ["Dr. Ana", "Sr(a). Ana Paz", "Lic. Dr. Ana", "Dr.", "Dr. ", "Dr.  Ana"]) == [
        "Ana", "Ana Paz", "Dr. Ana", "", "", " Ana"]
    unchanged = ["dr. Ana", "Dra. Ana", "Sra. Ana", "Dr.Ana", " Dr. Ana", "Ana Dr.", "", None]
    assert apply(session, strip_honorific, unchanged) == unchanged


def test_address_split(session):
    values = ["a, b, JAL", "sin coma", "a,", ",JAL", None, "x, jal "]
    assert apply(session, last_segment, values) == ["JAL", "sin coma", "", "JAL", None, "jal"]
    assert apply(session, drop_last_segment, values) == ["a, b", "", "a", "", "", "x"]


def test_integer_conversions(session):
    assert apply(session, parse_int, ["002", " 7 ", "x", "12.7", "-3", "", None]) == [2, 7, None, None, -3, None, None]
    assert apply(session, to_int, [12.7, -12.7, float("nan"), 3e9, None], "double") == [12, -12, None, None, None]
    assert apply(session, to_int, [3000000000, 5], "bigint") == [None, 5]


def test_float_text(session):
    got = apply(session, parse_float, ["3", " 3.0 ", "-1e3", ".5", "NaN", "sin dato", "N/A", "-", "", "1,5", None])
    assert got[:4] == [3.0, 3.0, -1000.0, 0.5]
    assert got[4] != got[4]
    assert got[5:] == [None] * 6


def test_parse_date(session):
    got = apply(session, parse_date, ["2017-02-03", "2017-02-30", "2017-2-3", "2017-02-03 10:00:00", "31/01/2019", "", "2019-02-29", None])
    assert got == [dt.date(2017, 2, 3)] + [None] * 7


def test_keys(session):
    assert apply(session, normalize_product, ["BÁSICO", " básico", "Básico", None]) == ["basico"] * 3 + [None]
    assert apply(session, person_key, ["Dr. Ana", " ANA ", "Dra. Ana", "Dr.", None]) == ["ana", "ana", "dra. ana", None, None]
    assert apply(session, email_domain, ["a@Example.COM ", "x@y@z.org", "sin arroba", "b@", None]) == [
        "example.com", "z.org", None, None, None]


def test_keep_first_nulls_first(spark):
    df = spark.createDataFrame([(1, "Beta"), (1, "alfa"), (2, "Beta"), (2, None)], "k int, v string")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], [F.col("v").asc_nulls_first()]).collect())
    assert got == [(1, "Beta"), (2, None)]


TEXT = st.text(alphabet=st.sampled_from(list("aeiouáéíóúÁÉÍÓÚñü'[] \n\r,.DrIng")), max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=15))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(fold_accents(strip_chars("v", "'")).alias("v"))
    twice = once.select(fold_accents(strip_chars("v", "'")).alias("v"))
    assert once.collect() == twice.collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), TEXT)), min_size=1, max_size=40), st.integers(1, 6))
def test_keep_first_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v string")
    order = [F.col("v").asc_nulls_first()]
    a = sorted(tuple(r) for r in keep_first(df, ["k"], order).collect())
    b = sorted(tuple(r) for r in keep_first(df.repartition(parts), ["k"], order).collect())
    assert a == b
    assert len({k for k, _ in a}) == len(a)


def test_lookup_join_keeps_unmatched_and_multiplies_duplicates(spark):
    from lendflow.operators.joins import lookup_join

    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, f string")
    lookup = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, name string")
    rows = lookup_join(fact, lookup, "k").select("f", "name").collect()
    assert sorted((r.f, r.name or "") for r in rows) == [("a", "x"), ("a", "y"), ("b", ""), ("c", "")]


def test_rate_is_narrowed_before_the_mean(spark):
    from lendflow.plans.enrich import product_rate_range

    apps = spark.createDataFrame([("basico", 4.1), ("basico", None), (None, 5.0), ("vacio", None)], "PRODUCTO string, TAZA double")
    got = {r.PRODUCTO: (r.MINIMO, r.MAXIMO, r.PROMEDIO) for r in product_rate_range(apps).collect()}
    assert got["basico"][2] == 4.099999904632568
    assert abs(got["basico"][0] - 4.1) < 1e-6
    assert got[None][2] == 5.0
    assert got["vacio"] == (None, None, None)


def test_strict_parsers_reject_a_trailing_line_feed(spark):
    row = spark.range(1).select(
        parse_date(F.lit("2019-01-02\n")).alias("a"), parse_loan_id(F.lit("[12\n]")).alias("b"), parse_float(F.lit("3\n")).alias("c")
    ).first()
    assert tuple(row) == (None, None, None)
