"""Derived tables: enriched borrowers and decisions, typed payments, rates per product.

The functions take curated tables (the output of :mod:`lendflow.plans.curate`)
and return DataFrames; the ``run_*`` functions read raw tables under a root,
curate them in the same plan, publish the result and return the written table.

Plan notes. Bank and plaza lists are lookups: they are joined with a
broadcast that is checked by a bounded row count, so the borrower table is
never shuffled for them. Decisions and applications both grow with the
business, so they meet in a shuffle join on the application id, with
adaptive execution free to split a skewed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.convert import coerce, parse_date, parse_int, to_int
from lendflow.functions.text import drop_last_segment, last_segment, strip_honorific
from lendflow.operators.aggregates import range_summary
from lendflow.operators.joins import lookup_join
from lendflow.plans import curate, sql
from lendflow.sources.parquet import new_workspace, publish, read_raw
from lendflow.sources.tables import (
    APPLICATIONS,
    APPLICATIONS_EXPANDED,
    BANKS,
    BORROWERS,
    BORROWERS_EXPANDED,
    DECISIONS,
    PAYMENTS,
    PAYMENTS_TYPED,
    PLAZAS,
    PRODUCT_RATES,
)


def plaza_name_per_code(plazas: DataFrame) -> DataFrame:
    """One plaza name per integer code: the first name in binary order, NULL first.

    Written as an aggregate (partial per task, final after the shuffle): a
    NULL name wins its code, otherwise the smallest name does. A NULL code is
    one group.
    """
    code = parse_int("DIGITOS").alias("ID_PLAZA")
    name = F.col("PLAZA")
    return plazas.groupBy(code).agg(
        F.when(F.max(name.isNull()), F.lit(None).cast("string")).otherwise(F.min(name)).alias("NOMBRE_PLAZA")
    )


def bank_names(banks: DataFrame) -> DataFrame:
    """Curated banks keyed by integer code; rows whose code is not an integer are dropped."""
    return banks.select(parse_int("DIGITOS").alias("ID_BANCO"), F.col("BANCO").alias("NOMBRE_BANCO")).filter(
        F.col("ID_BANCO").isNotNull()
    )


def address_split(borrowers: DataFrame) -> DataFrame:
    """Street part and state code of each curated borrower address, split at the last comma."""
    return borrowers.select(
        F.col("ID"),
        drop_last_segment("DIRECCION").alias("CALLE"),
        last_segment("DIRECCION").alias("ESTADO"),
    )


def borrowers_expanded(borrowers: DataFrame, banks: DataFrame, plazas: DataFrame) -> DataFrame:
    """Curated borrowers with untitled name, street and state, bank name and one plaza name.

    A bank code listed twice doubles its borrowers; an unlisted or NULL code
    keeps the borrower with NULL names.
    """
    people = borrowers.select(
        F.col("ID").alias("ID_SOLICITANTE"),
        strip_honorific("NOMBRE").alias("NOMBRE_SOLICITANTE"),
        drop_last_segment("DIRECCION").alias("DIRECCION"),
        last_segment("DIRECCION").alias("ESTADO"),
        "CP",
        "FECHA_NACIMIENTO",
        "CORREO",
        F.col("PLAZA").alias("ID_PLAZA"),
        F.col("BANCO").alias("ID_BANCO"),
        "CLABE",
    )
    with_bank = lookup_join(people, bank_names(banks), "ID_BANCO")
    with_plaza = lookup_join(with_bank, plaza_name_per_code(plazas), "ID_PLAZA")
    return with_plaza.select(
        "ID_SOLICITANTE",
        "NOMBRE_SOLICITANTE",
        "DIRECCION",
        "ESTADO",
        "CP",
        "FECHA_NACIMIENTO",
        "CORREO",
        "ID_PLAZA",
        "NOMBRE_PLAZA",
        "ID_BANCO",
        "NOMBRE_BANCO",
        "CLABE",
    )


def applications_expanded(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """Each curated decision with typed dates and amounts plus its application's fields.

    A repeated application id multiplies rows; a decision without an
    application keeps one row with NULL product, rate and name; rejections stay.
    """
    apps = applications.select(
        F.col("ID").alias("__app_id"),
        "PRODUCTO",
        coerce("TAZA", "float").alias("TASA"),
        strip_honorific("SOLICITANTE").alias("NOMBRE_SOLICITANTE"),
    )
    joined = decisions.join(apps, decisions["SOLICITUD_ID"] == apps["__app_id"], "left")
    return joined.select(
        parse_date("FECHA_APROBADO").alias("FECHA_APROBADO"),
        parse_date("FECHA_SOLICITUD").alias("FECHA_SOLICITUD"),
        parse_date("FECHA_LIMITE").alias("FECHA_LIMITE"),
        to_int("MONTO_SOLICITADO").alias("MONTO_SOLICITADO"),
        coerce("MONTO_APROBADO", "float").alias("MONTO_APROBADO"),
        to_int("SOLICITUD_ID").alias("SOLICITUD_ID"),
        "PRODUCTO",
        "TASA",
        "NOMBRE_SOLICITANTE",
    )


def payments_typed(payments: DataFrame) -> DataFrame:
    """Curated payments with a real date, a 32-bit float amount and an int loan id."""
    return payments.select(
        parse_date("FECHA").alias("FECHA_PAGO"),
        coerce("CANTIDAD", "float").alias("CANTIDAD"),
        parse_int("PRESTAMO").alias("SOLICITUD_ID"),
    )


def product_rate_range(applications: DataFrame) -> DataFrame:
    """Smallest, largest and mean interest rate per curated product, over all applications.

    Rates are narrowed to 32-bit float first and averaged in double, so 4.1
    counts as 4.099999904632568. Products group exactly as curated.
    """
    rated = applications.select("PRODUCTO", coerce("TAZA", "float").alias("TASA"))
    return range_summary(rated, "PRODUCTO", "TASA")


# Curated inputs computed in the same plan as the job that needs them.


def curated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table under ``root`` passed through its cleaning."""
    return curate.CLEANERS[table](read_raw(spark, root, table))


def borrowers_expanded_from(spark: SparkSession, root: str) -> DataFrame:
    return borrowers_expanded(curated(spark, root, BORROWERS), curated(spark, root, BANKS), curated(spark, root, PLAZAS))


def applications_expanded_from(spark: SparkSession, root: str) -> DataFrame:
    return applications_expanded(curated(spark, root, DECISIONS), curated(spark, root, APPLICATIONS))


def run_borrowers_expanded(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish enriched borrowers as ``prestamos_destinatarios_expandida``."""
    lake = lake_root or new_workspace(spark, "borrowers-expanded")
    return publish(borrowers_expanded_from(spark, root), lake, BORROWERS_EXPANDED)


def run_applications_expanded(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish enriched decisions as ``prestamos_solicitudes_expandida``."""
    lake = lake_root or new_workspace(spark, "applications-expanded")
    return publish(applications_expanded_from(spark, root), lake, APPLICATIONS_EXPANDED)


def run_payments_typed(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish typed payments as ``prestamos_pagos_formato``."""
    lake = lake_root or new_workspace(spark, "payments-typed")
    return publish(payments_typed(curated(spark, root, PAYMENTS)), lake, PAYMENTS_TYPED)


def run_product_rate_range(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the rate range per product as ``prestamos_productos_tasa``."""
    lake = lake_root or new_workspace(spark, "product-rate-range")
    return publish(product_rate_range(curated(spark, root, APPLICATIONS)), lake, PRODUCT_RATES)


def run_plaza_name_per_code(spark: SparkSession, root: str) -> DataFrame:
    """The plaza lookup used by the borrower enrichment."""
    return plaza_name_per_code(curated(spark, root, PLAZAS))


def run_address_split(spark: SparkSession, root: str) -> DataFrame:
    """Street and state of every curated borrower address."""
    return address_split(curated(spark, root, BORROWERS))


# Reference SQL over the raw tables.
BORROWERS_EXPANDED_SQL = sql.BORROWERS_EXPANDED_EXPR

APPLICATIONS_EXPANDED_SQL = sql.APPLICATIONS_EXPANDED_EXPR

PAYMENTS_TYPED_SQL = f"""
SELECT {sql.strict_date('fecha')} AS FECHA_PAGO,
       CAST(cantidad AS FLOAT) AS CANTIDAD,
       {sql.loan_id('prestamo')} AS SOLICITUD_ID
FROM pagos"""

PRODUCT_RATE_RANGE_SQL = f"""
SELECT {sql.fold('producto')} AS PRODUCTO,
       min(CAST(taza AS FLOAT)) AS MINIMO,
       max(CAST(taza AS FLOAT)) AS MAXIMO,
       avg(CAST(CAST(taza AS FLOAT) AS DOUBLE)) AS PROMEDIO
FROM solicitudes
GROUP BY 1"""

PLAZA_NAME_PER_CODE_SQL = sql.PLAZA_NAMES_EXPR

ADDRESS_SPLIT_SQL = f"""
SELECT {sql.long_to_int('id')} AS ID,
       {sql.drop_last_segment(sql.fold("replace(direccion, chr(10), '')"))} AS CALLE,
       {sql.last_segment(sql.fold("replace(direccion, chr(10), '')"))} AS ESTADO
FROM destinatarios"""
