"""Cleaning jobs: stage-layer extracts to curated tables.

Each cleaning is one projection over its input: no shuffle, no Python, and
every input row is kept (duplicates included). Column names come out upper
case in their original order. The ``run_*`` functions read the raw table
under a root folder, publish the curated table (Parquet plus a ten-row CSV
sample) under a lake root, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendflow.functions.columns import uppercase_columns
from lendflow.functions.convert import coerce, parse_float, to_int
from lendflow.functions.text import (
    BRACKETS,
    LINE_FEED,
    SINGLE_QUOTE,
    fold_accents,
    repair_words,
    strip_chars,
)
from lendflow.plans import sql
from lendflow.sources.parquet import new_workspace, publish, read_raw
from lendflow.sources.tables import (
    APPLICATIONS,
    BANKS,
    BORROWERS,
    CURATED_NAMES,
    DECISIONS,
    PAYMENTS,
    PLAZAS,
)


def clean_banks(banks: DataFrame) -> DataFrame:
    """Quotes deleted from both columns; damaged words repaired, then accents folded.

    The code stays text, so its leading zeros stay.
    """
    df = uppercase_columns(banks)
    return df.withColumns(
        {
            "DIGITOS": strip_chars("DIGITOS", SINGLE_QUOTE),
            "BANCO": fold_accents(repair_words(strip_chars("BANCO", SINGLE_QUOTE))),
        }
    )


def clean_plazas(plazas: DataFrame) -> DataFrame:
    """Quotes deleted from both columns and accents folded in the name; repeated codes stay."""
    df = uppercase_columns(plazas)
    return df.withColumns(
        {
            "DIGITOS": strip_chars("DIGITOS", SINGLE_QUOTE),
            "PLAZA": fold_accents(strip_chars("PLAZA", SINGLE_QUOTE)),
        }
    )


BORROWER_TEXT_COLUMNS = ("NOMBRE", "DIRECCION", "EMPLEO", "EMPLEADOR")
BORROWER_CODE_COLUMNS = ("ID", "BANCO", "PLAZA")


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """Codes as int (NULL outside 32-bit range); accents folded and line feeds deleted in text.

    Carriage returns stay, and nothing replaces a deleted line feed.
    """
    df = uppercase_columns(borrowers)
    changes = {c: to_int(c) for c in BORROWER_CODE_COLUMNS}
    changes.update({c: strip_chars(fold_accents(c), LINE_FEED) for c in BORROWER_TEXT_COLUMNS})
    return df.withColumns(changes)


def clean_applications(applications: DataFrame) -> DataFrame:
    """Description read as a 32-bit float; accents folded in product and applicant."""
    df = uppercase_columns(applications)
    return df.withColumns(
        {
            "DESCRIPCION": parse_float("DESCRIPCION"),
            "PRODUCTO": fold_accents("PRODUCTO"),
            "SOLICITANTE": fold_accents("SOLICITANTE"),
        }
    )


def clean_decisions(decisions: DataFrame) -> DataFrame:
    """Requested amount as double; every decision kept, rejections and orphans included."""
    df = uppercase_columns(decisions)
    return df.withColumns({"MONTO_SOLICITADO": coerce("MONTO_SOLICITADO", "double")})


def clean_payments(payments: DataFrame) -> DataFrame:
    """Date, amount (double) and loan reference without brackets; other columns dropped."""
    df = uppercase_columns(payments)
    return df.select(
        "FECHA",
        coerce("CANTIDAD", "double").alias("CANTIDAD"),
        strip_chars("PRESTAMO", BRACKETS).alias("PRESTAMO"),
    )


CLEANERS = {
    BANKS: clean_banks,
    PLAZAS: clean_plazas,
    BORROWERS: clean_borrowers,
    APPLICATIONS: clean_applications,
    DECISIONS: clean_decisions,
    PAYMENTS: clean_payments,
}


def curate(spark: SparkSession, source_root: str, table: str, lake_root: str) -> DataFrame:
    """Clean one raw table and publish it under the lake root; returns the written table."""
    cleaned = CLEANERS[table](read_raw(spark, source_root, table))
    return publish(cleaned, lake_root, CURATED_NAMES[table])


def _runner(table: str):
    def run(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
        lake = lake_root or new_workspace(spark, f"curate-{table}")
        return curate(spark, root, table, lake)

    run.__name__ = f"run_clean_{table}"
    run.__doc__ = f"Clean raw ``{table}`` under ``root`` and publish it as ``{CURATED_NAMES[table]}``."
    return run


run_clean_banks = _runner(BANKS)
run_clean_plazas = _runner(PLAZAS)
run_clean_borrowers = _runner(BORROWERS)
run_clean_applications = _runner(APPLICATIONS)
run_clean_decisions = _runner(DECISIONS)
run_clean_payments = _runner(PAYMENTS)


# Reference SQL: what each cleaning returns, stated over the raw tables.
CLEAN_BANKS_SQL = f"""
SELECT replace(digitos, '''', '') AS DIGITOS,
       {sql.fold(f"replace(replace(replace(replace(replace(banco, '''', ''), 'BAJ{chr(0xFFFD)}O', 'BAJÍO'), 'VALU{chr(0xFFFD)}', 'VALUÉ'), '{chr(0xFFFD)}NICA', 'ÚNICA'), 'CONSULTOR{chr(0xFFFD)}A', 'CONSULTORÍA')")} AS BANCO
FROM bancos"""

CLEAN_PLAZAS_SQL = f"""
SELECT replace(digitos, '''', '') AS DIGITOS, {sql.fold("replace(plaza, '''', '')")} AS PLAZA
FROM plazas"""

CLEAN_BORROWERS_SQL = f"""
SELECT {sql.long_to_int('id')} AS ID,
       replace({sql.fold('nombre')}, chr(10), '') AS NOMBRE,
       replace({sql.fold('direccion')}, chr(10), '') AS DIRECCION,
       cp AS CP, fecha_nacimiento AS FECHA_NACIMIENTO,
       replace({sql.fold('empleo')}, chr(10), '') AS EMPLEO,
       replace({sql.fold('empleador')}, chr(10), '') AS EMPLEADOR,
       correo AS CORREO, {sql.long_to_int('banco')} AS BANCO, {sql.long_to_int('plaza')} AS PLAZA, clabe AS CLABE
FROM destinatarios"""

CLEAN_APPLICATIONS_SQL = sql.CURATED_APPLICATIONS_EXPR

CLEAN_DECISIONS_SQL = """
SELECT fecha_aprobado AS FECHA_APROBADO, fecha_solicitud AS FECHA_SOLICITUD, fecha_limite AS FECHA_LIMITE,
       CAST(monto_solicitado AS DOUBLE) AS MONTO_SOLICITADO, monto_aprobado AS MONTO_APROBADO,
       solicitud_id AS SOLICITUD_ID, respuesta AS RESPUESTA
FROM solicitudes_procesadas"""

CLEAN_PAYMENTS_SQL = """
SELECT fecha AS FECHA, CAST(cantidad AS DOUBLE) AS CANTIDAD,
       replace(replace(prestamo, '[', ''), ']', '') AS PRESTAMO
FROM pagos"""
