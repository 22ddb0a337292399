"""Single-step queries: each applies one building block to a raw table.

They are the smallest end-to-end uses of the library's sources, sinks,
column functions and operators over the lending tables, and each has
reference SQL beside it, so a change to one building block shows up in the
query that uses it alone. Inputs are tables that grow with the business
(borrowers, applications, decisions, payments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.columns import map_columns, uppercase_columns
from lendflow.functions.convert import coerce, parse_date, parse_int, to_int
from lendflow.functions.text import (
    BRACKETS,
    SINGLE_QUOTE,
    TITLES,
    drop_last_segment,
    fold_accents,
    last_segment,
    repair_words,
    strip_chars,
    strip_honorific,
)
from lendflow.operators.aggregates import range_summary
from lendflow.operators.joins import lookup_join
from lendflow.operators.windows import keep_first, number_rows
from lendflow.plans import sql
from lendflow.plans.curate import clean_banks, clean_plazas
from lendflow.plans.enrich import bank_names, plaza_name_per_code
from lendflow.sources.parquet import limit_rows, new_workspace, publish, read_raw, read_sample, read_table, write_sample, write_table
from lendflow.sources.tables import APPLICATIONS, BANKS, BORROWERS, DECISIONS, PAYMENTS, PLAZAS, STAGE


def _raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_raw(spark, root, table)


# Sources and sinks.


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw applications table."""
    return _raw(spark, root, APPLICATIONS)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stage-layer table with the raw decisions and read it back."""
    lake = new_workspace(spark, "parquet-sink")
    write_table(_raw(spark, root, DECISIONS), lake, STAGE, DECISIONS)
    return read_table(spark, lake, STAGE, DECISIONS)


def csv_sample_sink(spark: SparkSession, root: str) -> DataFrame:
    """The ten first applications by id written as a CSV sample, read back."""
    df = _raw(spark, root, APPLICATIONS).select("id", "fecha", "monto", "producto", "taza")
    path = write_sample(df, f"{new_workspace(spark, 'csv-sample')}/sample", 10, df.columns)
    return read_sample(spark, path, df.schema)


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments published as a table with a sample; returns the written table."""
    return publish(_raw(spark, root, PAYMENTS), new_workspace(spark, "publish-table"), PAYMENTS)


# Projections and predicates.


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers with columns kept, reordered and renamed, and the job fields dropped."""
    df = _raw(spark, root, BORROWERS).drop("empleo", "empleador")
    return df.select(
        F.col("id").alias("ID_SOLICITANTE"),
        F.col("nombre").alias("NOMBRE_SOLICITANTE"),
        "direccion",
        "cp",
        F.col("banco").alias("ID_BANCO"),
        F.col("plaza").alias("ID_PLAZA"),
        "clabe",
    )


def uppercase_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw decisions with upper-case column names."""
    return uppercase_columns(_raw(spark, root, DECISIONS))


def map_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers with accents folded in the name, job and employer, in one projection."""
    return map_columns(_raw(spark, root, BORROWERS), ["nombre", "empleo", "empleador"], fold_accents)


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Approved decisions only."""
    return _raw(spark, root, DECISIONS).filter(F.col("respuesta") == F.lit(True))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """The title each borrower's name starts with, by ordered equality tests; NULL when none."""
    first = F.substring_index("nombre", " ", 1)
    title = F.lit(None).cast("string")
    for t in reversed(TITLES):
        title = F.when(first == F.lit(t), F.lit(t)).otherwise(title)
    return _raw(spark, root, BORROWERS).select("id", title.alias("title"))


# Joins, aggregates, windows, limits.


def lookup_join_banks(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's bank code with the bank name; unlisted codes keep a NULL name."""
    people = _raw(spark, root, BORROWERS).select("id", to_int("banco").alias("ID_BANCO"))
    joined = lookup_join(people, bank_names(clean_banks(_raw(spark, root, BANKS))), "ID_BANCO")
    return joined.select("id", "ID_BANCO", "NOMBRE_BANCO")


def lookup_join_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's plaza code with one plaza name, the lookup first cut to one row per code."""
    people = _raw(spark, root, BORROWERS).select("id", to_int("plaza").alias("ID_PLAZA"))
    joined = lookup_join(people, plaza_name_per_code(clean_plazas(_raw(spark, root, PLAZAS))), "ID_PLAZA")
    return joined.select("id", "ID_PLAZA", "NOMBRE_PLAZA")


def fact_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Each decision with its application's product and rate; both sides grow with the business."""
    decisions = _raw(spark, root, DECISIONS).select("solicitud_id", "respuesta")
    apps = _raw(spark, root, APPLICATIONS).select(F.col("id").alias("solicitud_id"), "producto", "taza")
    return decisions.join(apps, "solicitud_id", "left")


def group_min_max_avg(spark: SparkSession, root: str) -> DataFrame:
    """Smallest, largest and mean requested amount per raw product."""
    return range_summary(_raw(spark, root, APPLICATIONS), "producto", "monto", ("min_monto", "max_monto", "avg_monto"))


def _versions_order():
    return [F.col("fecha_lim").desc_nulls_last(), F.col("fecha").desc_nulls_last(), F.col("monto").desc(), F.col("taza").desc_nulls_last()]


def window_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each application id numbered from the latest limit date."""
    apps = _raw(spark, root, APPLICATIONS).select("id", "fecha", "fecha_lim", "monto", "taza").distinct()
    return number_rows(apps, ["id"], _versions_order(), "version")


def keep_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each application id (amendments replace earlier rows)."""
    apps = _raw(spark, root, APPLICATIONS).select("id", "fecha", "fecha_lim", "monto", "taza").distinct()
    return keep_first(apps, ["id"], _versions_order())


def top_payments(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest payment rows, ties to the smaller folio."""
    rows = _raw(spark, root, PAYMENTS).select("folio", "cantidad", "prestamo")
    return limit_rows(rows, 10, [F.col("cantidad").desc_nulls_last(), F.col("folio").asc()])


# Text, arrays and conversions.


def repaired_bank_names(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's bank name as listed, quotes deleted and damaged words repaired (accents kept)."""
    banks = (
        _raw(spark, root, BANKS)
        .select(
            parse_int(strip_chars("digitos", SINGLE_QUOTE)).alias("code"),
            repair_words(strip_chars("banco", SINGLE_QUOTE)).alias("banco"),
        )
        .filter(F.col("code").isNotNull())
    )
    people = _raw(spark, root, BORROWERS).select("id", to_int("banco").alias("code"))
    return lookup_join(people, banks, "code").select("id", "code", "banco")


def strip_brackets(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, PAYMENTS).select("folio", strip_chars("prestamo", BRACKETS).alias("prestamo"))


def fold_applicant_accents(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, APPLICATIONS).select("id", fold_accents("solicitante").alias("solicitante"))


def trim_products(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, APPLICATIONS).select("id", F.trim("producto").alias("producto"))


def untitled_names(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, BORROWERS).select("id", strip_honorific("nombre").alias("nombre"))


def address_state(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, BORROWERS).select("id", last_segment("direccion").alias("estado"))


def address_street(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, BORROWERS).select("id", drop_last_segment("direccion").alias("calle"))


def _name_tokens():
    return F.split(F.col("nombre"), " ")


def name_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Space-separated tokens in each name, empty tokens included; NULL name gives NULL."""
    count = F.when(F.col("nombre").isNotNull(), F.size(_name_tokens()))
    return _raw(spark, root, BORROWERS).select("id", count.alias("tokens"))


def name_first_last_token(spark: SparkSession, root: str) -> DataFrame:
    """First and last space-separated token of each name."""
    tokens = _name_tokens()
    return _raw(spark, root, BORROWERS).select(
        "id", F.get(tokens, 0).alias("first_token"), F.get(tokens, F.size(tokens) - 1).alias("last_token")
    )


def name_tail_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens after the first, as an array (one-based slice with a computed length)."""
    tokens = _name_tokens()
    return _raw(spark, root, BORROWERS).select("id", F.slice(tokens, F.lit(2), F.size(tokens) - 1).alias("tail"))


def name_tail_text(spark: SparkSession, root: str) -> DataFrame:
    """Tokens after the first joined by spaces; a NULL name gives ''."""
    tokens = _name_tokens()
    return _raw(spark, root, BORROWERS).select("id", F.concat_ws(" ", F.slice(tokens, F.lit(2), F.size(tokens) - 1)).alias("tail"))


def requested_as_int(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, DECISIONS).select("solicitud_id", to_int("monto_solicitado").alias("monto_solicitado"))


def amount_as_double(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, APPLICATIONS).select("id", coerce("monto", "double").alias("monto"))


def rate_as_float(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, APPLICATIONS).select("id", coerce("taza", "float").alias("taza"))


def application_dates(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, APPLICATIONS).select("id", parse_date("fecha").alias("fecha"), parse_date("fecha_lim").alias("fecha_lim"))


# Reference SQL over the raw tables.

PARQUET_SCAN_SQL = "SELECT * FROM solicitudes"
PARQUET_SINK_SQL = "SELECT * FROM solicitudes_procesadas"
CSV_SAMPLE_SINK_SQL = """
SELECT id, fecha, monto, producto, taza FROM solicitudes
ORDER BY id, fecha NULLS FIRST, monto, producto NULLS FIRST, taza NULLS FIRST LIMIT 10"""
PUBLISH_TABLE_SQL = "SELECT * FROM pagos"
PROJECT_RENAME_SQL = """
SELECT id AS ID_SOLICITANTE, nombre AS NOMBRE_SOLICITANTE, direccion, cp, banco AS ID_BANCO, plaza AS ID_PLAZA, clabe
FROM destinatarios"""
UPPERCASE_COLUMN_NAMES_SQL = """
SELECT fecha_aprobado AS FECHA_APROBADO, fecha_solicitud AS FECHA_SOLICITUD, fecha_limite AS FECHA_LIMITE,
       monto_solicitado AS MONTO_SOLICITADO, monto_aprobado AS MONTO_APROBADO, solicitud_id AS SOLICITUD_ID,
       respuesta AS RESPUESTA
FROM solicitudes_procesadas"""
MAP_TEXT_COLUMNS_SQL = f"""
SELECT id, {sql.fold('nombre')} AS nombre, direccion, cp, fecha_nacimiento, {sql.fold('empleo')} AS empleo,
       {sql.fold('empleador')} AS empleador, correo, banco, plaza, clabe
FROM destinatarios"""
FILTER_EQUALS_SQL = "SELECT * FROM solicitudes_procesadas WHERE respuesta = true"
CASE_WHEN_SQL = f"""
SELECT id, CASE WHEN split_part(nombre, ' ', 1) IN ({sql.TITLE_LIST}) THEN split_part(nombre, ' ', 1) END AS title
FROM destinatarios"""
LOOKUP_JOIN_SQL = f"""
SELECT d.id, {sql.long_to_int('d.banco')} AS ID_BANCO, b.NOMBRE_BANCO
FROM destinatarios d
LEFT JOIN (SELECT code, BANCO AS NOMBRE_BANCO FROM ({sql.BANK_NAMES_EXPR}) WHERE code IS NOT NULL) b
  ON {sql.long_to_int('d.banco')} = b.code"""
LOOKUP_JOIN_DEDUPED_SQL = f"""
SELECT d.id, {sql.long_to_int('d.plaza')} AS ID_PLAZA, p.NOMBRE_PLAZA
FROM destinatarios d LEFT JOIN ({sql.PLAZA_NAMES_EXPR}) p ON {sql.long_to_int('d.plaza')} = p.ID_PLAZA"""
FACT_LEFT_JOIN_SQL = """
SELECT d.solicitud_id, d.respuesta, a.producto, a.taza
FROM solicitudes_procesadas d LEFT JOIN solicitudes a ON d.solicitud_id = a.id"""
GROUP_MIN_MAX_AVG_SQL = """
SELECT producto, min(monto) AS min_monto, max(monto) AS max_monto, avg(monto) AS avg_monto
FROM solicitudes GROUP BY producto"""
_VERSIONS = "SELECT DISTINCT id, fecha, fecha_lim, monto, taza FROM solicitudes"
_VERSION_ORDER = "fecha_lim DESC NULLS LAST, fecha DESC NULLS LAST, monto DESC, taza DESC NULLS LAST"
WINDOW_ROW_NUMBER_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY {_VERSION_ORDER}) AS INTEGER) AS version
FROM ({_VERSIONS})"""
KEEP_FIRST_PER_KEY_SQL = f"""
SELECT id, fecha, fecha_lim, monto, taza FROM ({_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_VERSION_ORDER}) = 1"""
TOP_PAYMENTS_SQL = "SELECT folio, cantidad, prestamo FROM pagos ORDER BY cantidad DESC NULLS LAST, folio LIMIT 10"
REPAIRED_BANK_NAMES_SQL = f"""
SELECT d.id, {sql.long_to_int('d.banco')} AS code, b.banco
FROM destinatarios d
LEFT JOIN (SELECT * FROM ({sql.REPAIRED_BANKS_EXPR}) WHERE code IS NOT NULL) b
  ON {sql.long_to_int('d.banco')} = b.code"""
STRIP_BRACKETS_SQL ="SELECT folio, replace(replace(prestamo, '[', ''), ']', '') AS prestamo FROM pagos"
FOLD_APPLICANT_ACCENTS_SQL = f"SELECT id, {sql.fold('solicitante')} AS solicitante FROM solicitudes"
TRIM_PRODUCTS_SQL = "SELECT id, trim(producto, ' ') AS producto FROM solicitudes"
UNTITLED_NAMES_SQL = f"SELECT id, {sql.untitle('nombre')} AS nombre FROM destinatarios"
ADDRESS_STATE_SQL = f"SELECT id, {sql.last_segment('direccion')} AS estado FROM destinatarios"
ADDRESS_STREET_SQL = f"SELECT id, {sql.drop_last_segment('direccion')} AS calle FROM destinatarios"
NAME_TOKEN_COUNT_SQL = "SELECT id, CAST(len(string_split(nombre, ' ')) AS INTEGER) AS tokens FROM destinatarios"
NAME_FIRST_LAST_TOKEN_SQL = """
SELECT id, string_split(nombre, ' ')[1] AS first_token, string_split(nombre, ' ')[-1] AS last_token
FROM destinatarios"""
NAME_TAIL_TOKENS_SQL = "SELECT id, string_split(nombre, ' ')[2:] AS tail FROM destinatarios"
NAME_TAIL_TEXT_SQL = "SELECT id, coalesce(array_to_string(string_split(nombre, ' ')[2:], ' '), '') AS tail FROM destinatarios"
REQUESTED_AS_INT_SQL = f"SELECT solicitud_id, {sql.double_to_int('monto_solicitado')} AS monto_solicitado FROM solicitudes_procesadas"
AMOUNT_AS_DOUBLE_SQL = "SELECT id, CAST(monto AS DOUBLE) AS monto FROM solicitudes"
RATE_AS_FLOAT_SQL = "SELECT id, CAST(taza AS FLOAT) AS taza FROM solicitudes"
APPLICATION_DATES_SQL = f"SELECT id, {sql.strict_date('fecha')} AS fecha, {sql.strict_date('fecha_lim')} AS fecha_lim FROM solicitudes"
