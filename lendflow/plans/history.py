"""What was on file about each borrower, and when.

The registration desk delivers a borrower's whole record each time it is saved.
Records reach the extracts late and more than once, so their order is that of
saving, and the record number tells copies apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_date
from lendflow.operators.versions import as_of_join, merge_versions
from lendflow.plans import sql
from lendflow.plans.borrowers import application_borrower_link
from lendflow.sources.parquet import read_raw
from lendflow.sources.tables import APPLICATIONS, BORROWER_EXTRACTS, BORROWERS, RAW_SCHEMAS

BORROWER_VALUES = tuple(name for name in RAW_SCHEMAS[BORROWERS].names if name != "id")


def borrower_history(extracts: DataFrame) -> DataFrame:
    """One row per version of each borrower's record, with the time from and until which it was on file."""
    records = extracts.select("id", "capturado", "secuencia", *BORROWER_VALUES).distinct()
    return merge_versions(records, "id", "capturado", "secuencia", BORROWER_VALUES)


def filing_dates(applications: DataFrame) -> DataFrame:
    """The earliest valid filing date of each application id that has one."""
    dates = applications.groupBy(F.col("id").alias("solicitud_id")).agg(F.min(parse_date("fecha")).alias("filed_on"))
    return dates.filter(F.col("filed_on").isNotNull())


def application_borrower_as_of(applications: DataFrame, borrowers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each application and linked borrower with the borrower's record as it was on the day of filing.

    Records saved later change nothing; before a borrower's first record the
    record's columns are NULL.
    """
    links = application_borrower_link(applications, borrowers).join(filing_dates(applications), "solicitud_id")
    records = extracts.withColumnRenamed("id", "borrower_id")
    values = ["secuencia", "direccion", "correo", "banco", "clabe"]
    return as_of_join(links, "filed_on", records, "borrower_id", "capturado", "secuencia", values)


def run_borrower_history(spark: SparkSession, root: str) -> DataFrame:
    return borrower_history(read_raw(spark, root, BORROWER_EXTRACTS))


def run_application_borrower_as_of(spark: SparkSession, root: str) -> DataFrame:
    return application_borrower_as_of(
        read_raw(spark, root, APPLICATIONS), read_raw(spark, root, BORROWERS), read_raw(spark, root, BORROWER_EXTRACTS)
    )


# Reference SQL over the raw tables.

_VALUES = ", ".join(BORROWER_VALUES)

BORROWER_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT ON (secuencia) * FROM extractos_destinatarios),
states AS (SELECT id, capturado, secuencia, {_VALUES}, row({_VALUES}) AS state FROM records),
marked AS (
    SELECT *, lag(secuencia) OVER w IS NULL OR lag(state) OVER w IS DISTINCT FROM state AS changed
    FROM states WINDOW w AS (PARTITION BY id ORDER BY capturado, secuencia)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, capturado AS valid_from,
       lead(capturado) OVER w AS valid_to, {_VALUES}
FROM marked WHERE changed
WINDOW w AS (PARTITION BY id ORDER BY capturado, secuencia)"""

APPLICATION_BORROWER_AS_OF_SQL = f"""
WITH a AS (SELECT id, {sql.person_key('solicitante')} AS k FROM solicitudes),
b AS (SELECT id, {sql.person_key('nombre')} AS k FROM destinatarios),
filed AS (SELECT id, min({sql.strict_date('fecha')}) AS filed_on FROM solicitudes GROUP BY id),
links AS (
    SELECT DISTINCT a.id AS solicitud_id, b.id AS borrower_id, f.filed_on
    FROM a JOIN b ON a.k = b.k JOIN filed f ON f.id = a.id WHERE f.filed_on IS NOT NULL
),
ranked AS (
    SELECT l.*, e.secuencia, e.direccion, e.correo, e.banco, e.clabe,
           row_number() OVER (PARTITION BY l.solicitud_id, l.borrower_id ORDER BY e.capturado DESC, e.secuencia DESC) AS rn
    FROM links l LEFT JOIN extractos_destinatarios e
      ON e.id = l.borrower_id AND CAST(e.capturado AS DATE) <= l.filed_on
)
SELECT solicitud_id, borrower_id, filed_on, secuencia, direccion, correo, banco, clabe FROM ranked WHERE rn = 1"""
