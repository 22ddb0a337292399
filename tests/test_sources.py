"""CSV sources and sinks: exact round trips through files the tests write."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lendflow.sources import csv
from lendflow.sources.csv import read_csv, write_csv
from lendflow.sources.parquet import publish, read_sample
from lendflow.sources.tables import RAW_SCHEMAS, schema_of


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_multiline_round_trip(spark, scratch):
    # Made-up borrower rows with CR LF and LF inside fields, quotes, commas and NULLs.
    rows = [
        (1, "Ana \"la\" Paz", "Calle 1\r\nCol. Centro, JAL", "01000", None, "Técnico, senior", 'Compañía "X"', "a@example.com", 2, 3, 10000000001),
        (2, None, "Domicilio conocido", "", "2017-02-30", None, "Line\nbreak", None, None, 4, 10000000002),
        (3, "  Dr. Luis ", "a,b\n,c", "02000-0042", "03/11/2017", "x", "y", "b@example.org", 5, None, 10000000003),
    ]
    schema = RAW_SCHEMAS["destinatarios"]
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df.repartition(2), f"{scratch}/borrowers")
    back = read_csv(spark, path, schema=schema, multiline=True)
    assert back.schema == schema
    # An empty text may come back as NULL; everything else, line breaks included, is exact.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    got = [tuple(None if v == "" else v for v in r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_multiline_files_are_bounded_by_rows(spark, scratch):
    df = spark.range(1000).selectExpr("id", "concat('line\n', id) AS note").coalesce(1)
    path = write_csv(df, f"{scratch}/notes", rows_per_file=100)
    assert len(glob.glob(f"{path}/*.csv")) == 10
    back = read_csv(spark, path, schema=df.schema, multiline=True)
    assert _rows(back) == _rows(df)


def test_cp850_bytes_decode(spark, scratch):
    folder = f"{scratch}/plazas"
    os.makedirs(folder)
    # Header and two rows in code page 850: A4 is ñ, A2 is ó, B5 is Á, 81 is ü.
    payload = b"digitos,plaza\n'001','Pe\xa4\xa2n'\n'002','\xb5lamo G\x81e'\n'003',\n"
    with open(f"{folder}/plazas.csv", "wb") as fh:
        fh.write(payload)
    back = read_csv(spark, folder, schema=RAW_SCHEMAS["plazas"], encoding="cp850")
    assert _rows(back) == sorted([("'001'", "'Peñón'"), ("'002'", "'Álamo Güe'"), ("'003'", None)], key=repr)


def test_cp850_write_read_round_trip(spark, scratch):
    rows = [("'001'", "'Peñón Güémez ÁÉ'"), ("'002'", None), ("'003'", "'Bahía'")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["plazas"])
    path = write_csv(df, f"{scratch}/p850", encoding="cp850", single_file=True)
    raw = open(glob.glob(f"{path}/*.csv")[0], "rb").read()
    assert b"Pe\xa4\xa2n" in raw
    assert _rows(read_csv(spark, path, schema=RAW_SCHEMAS["plazas"], encoding="cp850")) == sorted(rows, key=repr)


def test_binds_columns_by_header_name(spark, scratch):
    folder = f"{scratch}/pagos"
    os.makedirs(folder)
    with open(f"{folder}/p.csv", "w") as fh:
        fh.write("PRESTAMO,extra,cantidad,fecha\n[5],9,12.5,2019-01-02\n[x], ,n/a,\n")
    schema = schema_of("fecha string, cantidad double, prestamo string")
    back = read_csv(spark, folder, schema=schema, null_tokens=["n/a"])
    assert back.columns == ["fecha", "cantidad", "prestamo"]
    assert _rows(back) == sorted([("2019-01-02", 12.5, "[5]"), (None, None, "[x]")], key=repr)


def test_publish_writes_table_and_sample(spark, scratch):
    df = spark.range(25).select(F.col("id"), (F.col("id") * 1.5).alias("x"), F.lit("a, \"b\"").alias("t"))
    written = publish(df, scratch, "demo", sample_rows=10, order_by=["id"])
    assert written.count() == 25
    sample = read_sample(spark, f"{scratch}/samples/demo", written.schema)
    assert _rows(sample) == _rows(df.filter("id < 10"))
    assert len(glob.glob(f"{scratch}/samples/demo/*.csv")) == 1


def test_csv_keeps_microseconds(spark, scratch):
    df = spark.sql("select 1 id, timestamp_ntz'2020-01-02 03:04:05.123456' at")
    write_csv(df, f"{scratch}/csv")
    assert read_csv(spark, f"{scratch}/csv", df.schema).collect() == df.collect()


def test_csv_type_inference(spark, scratch):
    rows = [("1", "1.5", "2020-01-02", "x", None), (None, "2", None, "3", None), ("-7", "NA", "2020-01-03", None, None)]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), f"{scratch}/csv")
    got = read_csv(spark, f"{scratch}/csv", null_tokens=["NA"], infer=True)
    assert [t for _, t in got.dtypes] == ["bigint", "double", "string", "string", "string"]
    assert {r.a for r in got.collect()} == {1, None, -7}


def test_undeclared_columns_are_typed_by_all_values(spark, scratch):
    """Null words, also quoted ones, change no type; values made up for the test."""
    columns = {
        "whole": ("007", "NA", " -5 ", '"NULL"'), "large": ("9223372036854775808", "1", "", "2"), "flag": ("TRUE", "false", "nan", "N/A"),
        "number": ("1.5", "-2E3", "Infinity", "4"), "text": ("true", "1", "-", "null"), "empty": ("", '""', "#N/A N/A", "None"),
        "day": ("2020-01-01", "NaN", "2020-01-02", "2020-01-03"),
    }
    lines = [",".join(columns), *(",".join(v[k] for v in columns.values()) for k in range(4))]
    with open(f"{scratch}/source.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    texts = csv.read_csv(spark, f"{scratch}/source.csv", null_tokens=csv.NULL_WORDS)
    types = csv.column_types(texts)
    assert types == [
        ("whole", "bigint", 2), ("large", "double", 1), ("flag", "boolean", 2), ("number", "double", 0),
        ("text", "string", 1), ("empty", "double", 4), ("day", "string", 1),
    ]
    typed = csv.apply_types(texts, types).collect()
    assert [r.whole for r in typed] == [7, None, -5, None]
    assert [r.flag for r in typed] == [True, False, None, None]
    assert [r.number for r in typed] == [1.5, -2000.0, float("inf"), 4.0]


LATE = [(str(k), "5", None, None, None, "x") for k in range(1500)] + [("-1", " 2.5", "TRUE", "word", None, "7"), (None, None, None, "7", None, None)]
LATE_TYPES = [("a", "bigint", 1), ("b", "double", 1), ("c", "boolean", 1501), ("d", "string", 1500), ("e", "double", 1502), ("f", "string", 1)]


def test_values_after_the_first_rows_still_decide_the_types(spark, scratch):
    """Only the last two of 1,502 rows show that b has fractions, c truth values and d words."""
    texts = spark.createDataFrame(LATE, "a string, b string, c string, d string, e string, f string").coalesce(1)
    assert csv.write_typed(texts, f"{scratch}/late") == csv.column_types(texts) == LATE_TYPES
    stored = spark.read.parquet(f"{scratch}/late")
    assert [t for _, t in stored.dtypes] == [t for _, t, _ in LATE_TYPES]
    assert tuple(stored.filter("a = -1").first()) == (-1, 2.5, True, "word", None, "7")
    assert stored.count() == 1502 and stored.filter("d = '7'").count() == 1


def test_a_source_without_rows_is_typed(spark, scratch):
    with open(f"{scratch}/source.csv", "w", encoding="utf-8") as file:
        file.write("a,b\n")
    assert csv.write_typed(csv.read_csv(spark, f"{scratch}/source.csv"), f"{scratch}/empty") == [("a", "double", 0), ("b", "double", 0)]
    assert spark.read.parquet(f"{scratch}/empty").dtypes == [("a", "double"), ("b", "double")]


def test_typing_reads_a_source_once(spark, scratch):
    """Beyond the first rows, each row is read once when they show the types already."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.range(20_000).selectExpr("CAST(id AS string) AS a").mapInArrow(counted, "a string")
    assert csv.write_typed(texts, f"{scratch}/once") == [("a", "bigint", 0)]
    assert 20_000 <= read.value < 40_000
