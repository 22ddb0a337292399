"""What applicants already owe when they apply.

Comparing every application with every loan of the same person would grow with
the square of a frequent applicant's files. Instead, each loan is reduced to the
days on which what it owes changes, and these changes are added up per person
and day, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_date
from lendflow.functions.text import person_key
from lendflow.operators.windows import in_bounded_parts
from lendflow.plans import sql
from lendflow.plans.loans import granted_loans
from lendflow.plans.payments import distinct_payments, has_loan_and_date, smallest_text
from lendflow.sources.parquet import read_raw
from lendflow.sources.tables import APPLICATIONS, DECISIONS, PAYMENTS

# Changes are added up as exact decimals, so that debts paid off leave exactly nothing.
MONEY = "decimal(26,6)"


def daily_debt_changes(decisions: DataFrame, payments: DataFrame, rows: int | None = None) -> DataFrame:
    """``(loan_id, day, loans, owed)``: how each day changes the number of open loans (by 1, 0 or -1) and what the loan owes.

    A loan owes its approved amount less the payments so far, from its start
    date on, and nothing while that is not above 0 in whole cents. ``rows`` is
    the number of rows of both tables, counted here unless it is known.
    """
    if rows is None:
        rows = decisions.count() + payments.count()
    loans = granted_loans(decisions).filter(F.col("start_date").isNotNull())
    paid = (
        distinct_payments(payments, has_loan_and_date() & F.col("amount").isNotNull())
        .groupBy(F.col("loan_id").cast("long").alias("loan_id"), "paid_on")
        .agg((-F.sum("amount")).alias("change"))
    )
    grants = loans.select("loan_id", F.col("start_date").alias("paid_on"), F.col("approved").alias("change"), "start_date")
    start = F.max("start_date").over(Window.partitionBy("loan_id"))
    days = (
        in_bounded_parts(grants.unionByName(paid, allowMissingColumns=True), "loan_id", rows)
        .withColumn("start_date", start)
        .filter(F.col("start_date").isNotNull())
        .groupBy("loan_id", F.greatest("paid_on", "start_date").alias("day"))
        .agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("loan_id").orderBy("day")
    balance = F.round(F.sum("change").over(by_day), 6)
    owed = F.when(F.round(balance * 100) > 0, balance).otherwise(0.0).try_cast(MONEY)
    states = days.select("loan_id", "day", owed.alias("owed")).withColumn("before", F.lag("owed", 1, 0).over(by_day))
    opened = (F.col("owed") > 0).cast("long") - (F.col("before") > 0).cast("long")
    return states.select("loan_id", "day", opened.alias("loans"), (F.col("owed") - F.col("before")).alias("owed"))


def changes_until_last_filing(filed: DataFrame, changes: DataFrame) -> DataFrame:
    """``(person, day, loans, owed)``: the daily changes of each person's loans up to that person's last application.

    Nobody asks what a person owes after that, so later changes, among them most
    payments of everyone's latest loan, need not be brought together per person.
    """
    last = filed.groupBy("person").agg(F.max("filed_on").alias("last_filed"))
    holders = filed.join(last, "person").select("loan_id", "person", "last_filed")
    return holders.join(changes, "loan_id").filter(F.col("day") <= F.col("last_filed")).select("person", "day", "loans", "owed")


def debt_at_application(applications: DataFrame, decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """Open loans of each application's applicant on the day it was filed, and what they owed.

    The application's own loan is left out. Persons are told apart by the name
    key; without one both figures are NULL. Applications without a valid filing
    date are left out, but their loans count.
    """
    filed = applications.groupBy(F.col("id").alias("loan_id")).agg(
        F.min(parse_date("fecha")).alias("filed_on"), smallest_text(person_key("solicitante")).alias("person")
    )
    rows = decisions.count() + payments.count()
    changes = daily_debt_changes(decisions, payments, rows)

    own = (
        filed.join(changes, "loan_id").filter(F.col("day") <= F.col("filed_on"))
        .groupBy("loan_id").agg(F.sum("loans").alias("own_loans"), F.sum("owed").alias("own_owed"))
    )

    dated = filed.filter(F.col("filed_on").isNotNull())
    asked = dated.filter(F.col("person").isNotNull()).select(
        "person", F.col("filed_on").alias("day"), F.lit(0).cast("long").alias("loans"), F.lit(0).cast(MONEY).alias("owed"), F.lit(True).alias("asked")
    )
    per_day = (
        changes_until_last_filing(filed, changes).withColumn("asked", F.lit(False)).unionByName(asked)
        .groupBy("person", "day").agg(F.sum("loans").alias("loans"), F.sum("owed").alias("owed"), F.bool_or("asked").alias("asked"))
    )
    per_day = in_bounded_parts(per_day, "person", applications.count() + rows)
    so_far = Window.partitionBy("person").orderBy("day")
    totals = per_day.select(
        "person", F.col("day").alias("filed_on"), "asked", F.sum("loans").over(so_far).alias("loans"), F.sum("owed").over(so_far).alias("owed")
    ).filter("asked").drop("asked")

    joined = dated.join(totals, ["person", "filed_on"], "left").join(own, "loan_id", "left")
    return joined.select(
        F.col("loan_id").alias("solicitud_id"),
        "filed_on",
        (F.col("loans") - F.coalesce("own_loans", F.lit(0))).alias("open_loans"),
        (F.col("owed") - F.coalesce("own_owed", F.lit(0))).cast("double").alias("owed"),
    )


def run_debt_at_application(spark: SparkSession, root: str) -> DataFrame:
    return debt_at_application(*[read_raw(spark, root, t) for t in (APPLICATIONS, DECISIONS, PAYMENTS)])


# Reference SQL over the raw tables: every application against every loan of the same person.

DEBT_AT_APPLICATION_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
filed AS (SELECT id, min({sql.strict_date('fecha')}) AS filed_on, min({sql.person_key('solicitante')}) AS person FROM solicitudes GROUP BY id),
granted AS (
    SELECT solicitud_id AS loan_id, max(CASE WHEN respuesta THEN monto_aprobado END) AS approved,
           min(CASE WHEN respuesta THEN {sql.strict_date('fecha_aprobado')} END) AS start_date
    FROM solicitudes_procesadas GROUP BY solicitud_id HAVING approved IS NOT NULL
),
pairs AS (
    SELECT a.id, a.filed_on, g.loan_id, g.approved
    FROM filed a JOIN filed o ON o.person = a.person AND o.id <> a.id JOIN granted g ON g.loan_id = o.id AND g.start_date <= a.filed_on
),
debts AS (
    SELECT p.id, p.loan_id, p.approved - coalesce(sum(d.cantidad), 0) AS owed
    FROM pairs p LEFT JOIN distinct_payments d ON d.loan_id = p.loan_id AND d.paid_on <= p.filed_on
    GROUP BY p.id, p.loan_id, p.approved
),
sums AS (SELECT id, count(*) AS open_loans, sum(owed) AS owed FROM debts WHERE round(owed, 2) > 0 GROUP BY id)
SELECT f.id AS solicitud_id, f.filed_on, CASE WHEN f.person IS NOT NULL THEN coalesce(s.open_loans, 0) END AS open_loans,
       CASE WHEN f.person IS NOT NULL THEN coalesce(s.owed, 0.0) END AS owed
FROM filed f LEFT JOIN sums s ON s.id = f.id WHERE f.filed_on IS NOT NULL"""
