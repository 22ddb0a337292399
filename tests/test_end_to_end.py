"""Dirty CSV files through every layer, twice into the same lake."""

from __future__ import annotations

import datetime as dt

from lendflow.plans import refresh
from lendflow.sources.csv import write_csv
from lendflow.sources.tables import CSV_ENCODINGS, RAW_SCHEMAS

FFFD = "�"

# Made-up extracts with the kinds of damage the real files carry: quotes,
# a lost byte, repeated codes, titles, multi-line addresses, bad dates and
# amounts, a redelivered payment and unreadable loan references.
ROWS = {
    "bancos": [("'046'", f"'BAJ{FFFD}O'"), ("'046'", "'CRÉDITO'"), ("'012'", "'D'ORIENTE'"), ("'099'", None)],
    "plazas": [("'001'", "'Peñón'"), ("'001'", "'Álamo'"), ("'002'", None), ("'003'", "'Bahía'")],
    "destinatarios": [
        (1, "Dr. Ana Pérez", "Calle 1\nCol. Centro, JAL", "01000", "1980-01-01", "Técnico", 'Cía "X"', "a@example.com", 46, 1, 10000000001),
        (2, "Luis Gómez", "Domicilio conocido", "02000-0042", "2017-02-30", None, None, "b@example.org", 7, 2, 10000000002),
        (3, None, None, None, None, None, None, None, None, 5, 10000000003),
    ],
    "solicitudes": [
        (10, "2017-01-03", "2017-01-04", "2018-01-03", 50000, "básico", 4.1, "3.0", "2018-01-03", "Dr. Ana Pérez"),
        (11, "2017-02-30", "2017-03-01", "2018-03-01", 20000, " BÁSICO", None, "sin dato", "2018-03-01", "Luis Gómez"),
        (12, "2018-05-05", "2018-05-06", "2019-05-05", 30000, None, 9.9, None, "2019-05-05", "Sra. Eva"),
    ],
    "solicitudes_procesadas": [
        ("2017-01-10", "2017-01-05", "2018-01-03", 50000.7, 50000.0, 10, True),
        ("2017-02-30", "2017-03-02", "2018-03-01", 20000.0, 0.0, 11, False),
        ("2017-01-11", "2017-01-05", "2018-01-03", 50000.0, 40000.0, 99, True),
    ],
    "pagos": [
        (1, "2017-02-01", 1000.0, "[10]", "cajero", dt.datetime(2017, 2, 2, 9)),
        (1, "2017-02-01", 1000.0, "[10]", "cajero", dt.datetime(2017, 2, 2, 9)),
        (2, "2017-2-1", 500.0, "[ 10]", "web", dt.datetime(2017, 2, 3, 9)),
        (3, "2017-03-01", None, "[]", "web", dt.datetime(2017, 3, 2, 9)),
        (4, "2017-03-01", 250.0, "[1, 2]", "cajero", dt.datetime(2017, 3, 2, 10)),
    ],
}


def _write_sources(spark, folder):
    files = {}
    for table, rows in ROWS.items():
        df = spark.createDataFrame(rows, RAW_SCHEMAS[table])
        files[table] = write_csv(df, f"{folder}/{table}", encoding=CSV_ENCODINGS.get(table, "UTF-8"), single_file=True)
    return files


def test_full_refresh_twice(spark, scratch):
    files = _write_sources(spark, f"{scratch}/in")
    lake = f"{scratch}/lake"
    first = sorted(tuple(r) for r in refresh.full_refresh(spark, files, lake).collect())
    snapshot = {
        name: sorted(map(repr, spark.read.parquet(f"{lake}/curated/{name}").collect())) for name, _ in first
    }
    second = sorted(tuple(r) for r in refresh.full_refresh(spark, files, lake).collect())
    assert first == second
    for name, _ in first:
        assert sorted(map(repr, spark.read.parquet(f"{lake}/curated/{name}").collect())) == snapshot[name]

    counts = dict(first)
    assert counts["prestamos_pagos"] == 5
    assert counts["prestamos_bancos"] == 4
    assert counts["prestamos_destinatarios_expandida"] == 4

    banks = {r.BANCO for r in spark.read.parquet(f"{lake}/curated/prestamos_bancos").collect()}
    assert {"BAJIO", "CREDITO", "DORIENTE", None} == banks
    borrowers = spark.read.parquet(f"{lake}/curated/prestamos_destinatarios_expandida").collect()
    ana = [r for r in borrowers if r.ID_SOLICITANTE == 1]
    assert {r.NOMBRE_BANCO for r in ana} == {"BAJIO", "CREDITO"}
    assert {(r.NOMBRE_SOLICITANTE, r.DIRECCION, r.ESTADO, r.NOMBRE_PLAZA) for r in ana} == {
        ("Ana Perez", "Calle 1Col. Centro", "JAL", "Alamo")
    }
    rates = {r.PRODUCTO: (r.MINIMO, r.PROMEDIO) for r in spark.read.parquet(f"{lake}/curated/prestamos_productos_tasa").collect()}
    assert abs(rates["basico"][1] - 4.099999904632568) < 1e-12
    assert rates[" BASICO"] == (None, None)
    typed = spark.read.parquet(f"{lake}/curated/prestamos_pagos_formato").collect()
    readable = [(r.SOLICITUD_ID, r.FECHA_PAGO) for r in typed if r.SOLICITUD_ID is not None]
    assert sorted(readable, key=repr) == sorted([(10, None), (10, dt.date(2017, 2, 1)), (10, dt.date(2017, 2, 1))], key=repr)
    assert len([r for r in typed if r.SOLICITUD_ID is None]) == 2
    sample = spark.read.option("header", True).csv(f"{lake}/samples/prestamos_pagos")
    assert sample.count() == 5
