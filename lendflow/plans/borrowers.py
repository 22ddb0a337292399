"""Borrower reports: locations, banks, e-mail domains, name links and identities.

Counts of borrowers are distinct ids, planned by Spark as a two-level
aggregate (per group and id, then per group), so a state or bank holding a
third of all borrowers is reduced inside every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_int
from lendflow.functions.text import SINGLE_QUOTE, email_domain, last_segment, person_key, strip_chars
from lendflow.operators.components import connected_components, star_links
from lendflow.operators.joins import broadcast_if_small
from lendflow.plans import sql
from lendflow.plans.curate import clean_borrowers
from lendflow.plans.enrich import borrowers_expanded_from, curated
from lendflow.plans.loans import loan_balances
from lendflow.sources.parquet import read_raw
from lendflow.sources.tables import APPLICATIONS, BANKS, BORROWERS, DECISIONS, PAYMENTS

# HyperLogLog++ relative standard deviation for the approximate counts: a
# 5% tolerance is five standard deviations away.
APPROX_RSD = 0.01


def borrower_states(borrowers: DataFrame) -> DataFrame:
    """Distinct (borrower id, state) pairs of curated borrowers, the state taken after the last comma."""
    return borrowers.select(F.col("ID").alias("ID_SOLICITANTE"), last_segment("DIRECCION").alias("ESTADO")).distinct()


def distinct_borrowers_by(expanded: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``ID_SOLICITANTE`` per group of ``keys``; NULL keys form groups."""
    return expanded.groupBy(*keys).agg(F.count_distinct("ID_SOLICITANTE").alias("borrowers"))


def borrowers_by_state(borrowers: DataFrame) -> DataFrame:
    """Distinct borrowers per state as written; a borrower with two states counts in both."""
    return distinct_borrowers_by(borrower_states(borrowers), "ESTADO")


def approx_distinct_borrowers_by_state(borrowers: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct borrowers per state, for very large borrower tables.

    Sketches of a few KB per state are merged map-side; no id is shuffled.
    """
    rows = borrowers.select(F.col("ID").alias("ID_SOLICITANTE"), last_segment("DIRECCION").alias("ESTADO"))
    return rows.groupBy("ESTADO").agg(F.approx_count_distinct("ID_SOLICITANTE", APPROX_RSD).alias("borrowers"))


def borrowers_by_bank(expanded: DataFrame) -> DataFrame:
    """Distinct borrowers per (bank code, bank name) of the enriched borrowers."""
    return distinct_borrowers_by(expanded, "ID_BANCO", "NOMBRE_BANCO")


def borrowers_by_plaza(expanded: DataFrame) -> DataFrame:
    """Distinct borrowers per (plaza code, plaza name) of the enriched borrowers."""
    return distinct_borrowers_by(expanded, "ID_PLAZA", "NOMBRE_PLAZA")


def bank_codes(banks: DataFrame) -> DataFrame:
    """Integer codes of the raw bank list; codes that are not integers are ignored."""
    code = parse_int(strip_chars("digitos", SINGLE_QUOTE))
    return banks.select(code.alias("code")).filter(F.col("code").isNotNull()).distinct()


def borrowers_without_bank(borrowers: DataFrame, banks: DataFrame) -> DataFrame:
    """Distinct (id, bank code) of borrowers whose code is NULL or not in the bank list."""
    pairs = borrowers.select("id", "banco").distinct()
    codes = broadcast_if_small(bank_codes(banks))
    return pairs.join(codes, pairs["banco"] == codes["code"], "left_anti")


def email_domain_counts(borrowers: DataFrame) -> DataFrame:
    """Distinct borrowers per lower-cased e-mail domain; addresses without one are left out."""
    rows = borrowers.select("id", email_domain("correo").alias("domain")).filter(F.col("domain").isNotNull())
    return rows.groupBy("domain").agg(F.count_distinct("id").alias("borrowers"))


def name_keys(df: DataFrame, id_col: str, name_col: str, id_name: str) -> DataFrame:
    return df.select(F.col(id_col).alias(id_name), person_key(name_col).alias("__key")).filter(
        F.col("__key").isNotNull()
    ).distinct()


def application_borrower_link(applications: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Distinct (application, borrower) pairs whose name keys are equal.

    Names are compared after accent folding, removing one title, trimming and
    lower-casing; empty names never link. Both sides are first reduced to
    distinct (id, name) pairs; a name carried by very many applications is a
    skewed partition of the shuffle join, which adaptive execution splits.
    """
    apps = name_keys(applications, "id", "solicitante", "solicitud_id")
    people = name_keys(borrowers, "id", "nombre", "borrower_id")
    return apps.join(people, "__key").select("solicitud_id", "borrower_id").distinct()


def loans_per_state(applications: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Applications per borrower state through the name link; one application may count in several states."""
    links = application_borrower_link(applications, borrowers)
    cleaned = clean_borrowers(borrowers.withColumn("borrower_id", F.col("id")))  # ids beyond 32 bits stay whole
    states = cleaned.select(F.col("borrower_id").alias("borrower_id"), last_segment("DIRECCION").alias("ESTADO")).distinct()
    joined = links.join(states, "borrower_id")
    return joined.groupBy("ESTADO").agg(F.count_distinct("solicitud_id").alias("applications"))


def borrower_identity_clusters(borrowers: DataFrame) -> DataFrame:
    """Cluster borrower ids that share an account number or an e-mail address, transitively.

    ``cluster_id`` is the smallest id of the cluster; an unlinked id is its own.
    """
    mail = F.lower(F.trim("correo"))
    links = [
        star_links(borrowers, "id", F.col("clabe")),
        star_links(borrowers, "id", F.when(mail != F.lit(""), mail)),
    ]
    nodes = borrowers.select("id")
    return connected_components(nodes, links).select("id", F.col("component").alias("cluster_id"))


# Runners over a folder of raw tables.


def run_borrowers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return borrowers_by_state(curated(spark, root, BORROWERS))


def run_approx_distinct_borrowers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_borrowers_by_state(curated(spark, root, BORROWERS))


def run_borrowers_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return borrowers_by_bank(borrowers_expanded_from(spark, root))


def run_borrowers_by_plaza(spark: SparkSession, root: str) -> DataFrame:
    return borrowers_by_plaza(borrowers_expanded_from(spark, root))


def run_borrowers_without_bank(spark: SparkSession, root: str) -> DataFrame:
    return borrowers_without_bank(read_raw(spark, root, BORROWERS), read_raw(spark, root, BANKS))


def run_email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return email_domain_counts(read_raw(spark, root, BORROWERS))


def run_application_borrower_link(spark: SparkSession, root: str) -> DataFrame:
    return application_borrower_link(read_raw(spark, root, APPLICATIONS), read_raw(spark, root, BORROWERS))


def run_loans_per_state(spark: SparkSession, root: str) -> DataFrame:
    return loans_per_state(read_raw(spark, root, APPLICATIONS), read_raw(spark, root, BORROWERS))


def run_borrower_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return borrower_identity_clusters(read_raw(spark, root, BORROWERS))


# Reference SQL over the raw tables.

_EXPANDED = f"expanded AS ({sql.BORROWERS_EXPANDED_EXPR})"

BORROWERS_BY_STATE_SQL = f"""
WITH {_EXPANDED}
SELECT ESTADO, count(DISTINCT ID_SOLICITANTE) AS borrowers FROM expanded GROUP BY ESTADO"""

BORROWERS_BY_BANK_SQL = f"""
WITH {_EXPANDED}
SELECT ID_BANCO, NOMBRE_BANCO, count(DISTINCT ID_SOLICITANTE) AS borrowers FROM expanded GROUP BY 1, 2"""

BORROWERS_BY_PLAZA_SQL = f"""
WITH {_EXPANDED}
SELECT ID_PLAZA, NOMBRE_PLAZA, count(DISTINCT ID_SOLICITANTE) AS borrowers FROM expanded GROUP BY 1, 2"""

BORROWERS_WITHOUT_BANK_SQL = f"""
WITH codes AS (SELECT {sql.strict_int("replace(digitos, '''', '')")} AS code FROM bancos)
SELECT DISTINCT id, banco FROM destinatarios
WHERE banco IS NULL OR banco NOT IN (SELECT code FROM codes WHERE code IS NOT NULL)"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH d AS (
    SELECT id, lower(trim(string_split(correo, '@')[-1], ' ')) AS domain FROM destinatarios
    WHERE contains(correo, '@')
)
SELECT domain, count(DISTINCT id) AS borrowers FROM d WHERE domain <> '' GROUP BY domain"""

APPLICATION_BORROWER_LINK_SQL = f"""
WITH a AS (SELECT id, {sql.person_key('solicitante')} AS k FROM solicitudes),
     b AS (SELECT id, {sql.person_key('nombre')} AS k FROM destinatarios)
SELECT DISTINCT a.id AS solicitud_id, b.id AS borrower_id
FROM a JOIN b ON a.k = b.k
WHERE a.k IS NOT NULL"""

LOANS_PER_STATE_SQL = f"""
WITH {_EXPANDED},
a AS (SELECT id, {sql.person_key('solicitante')} AS k FROM solicitudes),
b AS (SELECT id, {sql.person_key('nombre')} AS k FROM destinatarios),
links AS (SELECT DISTINCT a.id AS solicitud_id, b.id AS borrower_id FROM a JOIN b ON a.k = b.k WHERE a.k IS NOT NULL)
SELECT e.ESTADO, count(DISTINCT l.solicitud_id) AS applications
FROM links l JOIN (SELECT DISTINCT ID_SOLICITANTE, ESTADO FROM expanded) e ON l.borrower_id = e.ID_SOLICITANTE
GROUP BY e.ESTADO"""


# Exposure.


def borrower_exposure(applications: DataFrame, decisions: DataFrame, payments: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Granted loans, approved money, money paid and outstanding balance per registered borrower.

    Loans reach borrowers through the name link; a loan whose applicant name
    matches several borrowers counts for each of them. Balances are one row
    per loan before the join, so the hot loan is one row like any other.
    """
    links = application_borrower_link(applications, borrowers)
    balances = loan_balances(decisions, payments).withColumnRenamed("loan_id", "solicitud_id")
    joined = links.join(balances, "solicitud_id")
    return joined.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("approved").alias("approved"),
        F.sum("paid").alias("paid"),
        F.sum("balance").alias("balance"),
    )


def run_borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    return borrower_exposure(
        read_raw(spark, root, APPLICATIONS),
        read_raw(spark, root, DECISIONS),
        read_raw(spark, root, PAYMENTS),
        read_raw(spark, root, BORROWERS),
    )


BORROWER_EXPOSURE_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
granted AS (
    SELECT solicitud_id AS loan_id,
           max(CASE WHEN respuesta AND monto_aprobado IS NOT NULL THEN monto_aprobado END) AS approved
    FROM solicitudes_procesadas GROUP BY solicitud_id HAVING approved IS NOT NULL
),
paid AS (
    SELECT loan_id, coalesce(sum(cantidad), 0.0) AS paid FROM distinct_payments
    WHERE loan_id IS NOT NULL GROUP BY loan_id
),
balances AS (
    SELECT g.loan_id, g.approved, coalesce(p.paid, 0.0) AS paid, g.approved - coalesce(p.paid, 0.0) AS balance
    FROM granted g LEFT JOIN paid p ON g.loan_id = p.loan_id
),
a AS (SELECT id, {sql.person_key('solicitante')} AS k FROM solicitudes),
b AS (SELECT id, {sql.person_key('nombre')} AS k FROM destinatarios),
links AS (SELECT DISTINCT a.id AS solicitud_id, b.id AS borrower_id FROM a JOIN b ON a.k = b.k WHERE a.k IS NOT NULL)
SELECT l.borrower_id, count(*) AS loans, sum(x.approved) AS approved, sum(x.paid) AS paid, sum(x.balance) AS balance
FROM links l JOIN balances x ON l.solicitud_id = x.loan_id
GROUP BY l.borrower_id"""
