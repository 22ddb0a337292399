"""The state of the loan portfolio: its balances over time, every loan's status, and how long repayment takes.

Payments are reduced to one row per loan and month, or loan and day, before
anything is ordered or joined, so the credit line that receives a large share
of them is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_date
from lendflow.operators.windows import in_bounded_parts
from lendflow.plans import sql
from lendflow.plans.loans import DEFAULT_AS_OF, granted_loans, loan_balances
from lendflow.plans.payments import application_products, distinct_payments, has_loan_and_date
from lendflow.sources.parquet import new_workspace, read_raw, read_table, write_table
from lendflow.sources.tables import APPLICATIONS, CURATED, DECISIONS, LOAN_BOOK, PAYMENTS


def cents(col) -> Column:
    """An amount in whole cents."""
    return F.round((F.col(col) if isinstance(col, str) else col) * 100).cast("long")


# Month ends.

# Greatest number of days overdue of each bucket, in order; loans beyond the last are in the open one.
OVERDUE_BUCKETS = (("current", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90))
LAST_BUCKET = "91+"


def overdue_bucket(days: Column) -> Column:
    """Name of the bucket for days overdue; NULL, for a loan without limit date, is current."""
    bucket = F.when(days.isNull(), F.lit(OVERDUE_BUCKETS[0][0]))
    for name, most in OVERDUE_BUCKETS:
        bucket = bucket.when(days <= most, F.lit(name))
    return bucket.otherwise(F.lit(LAST_BUCKET))


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def _balances_until_next_change(decisions: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """``(loan_id, owed, limit_date, first, until)``: what each loan owes at the ends of the months ``first`` to ``until``.

    A loan's rows cover every month from its start to the last one that ends by
    ``as_of``. Its balance changes only in months with payments.
    """
    day = F.lit(as_of)
    last = F.when(F.last_day(day) == day, _month(day)).otherwise(_month(day) - 1)
    loans = granted_loans(decisions).filter(F.col("start_date").isNotNull())
    grants = loans.select("loan_id", _month(F.col("start_date")).alias("month"), F.col("approved").alias("change"), "limit_date",
                          _month(F.col("start_date")).alias("start"))
    paid = (
        distinct_payments(payments, has_loan_and_date() & F.col("amount").isNotNull())
        .groupBy(F.col("loan_id").cast("long").alias("loan_id"), _month(F.col("paid_on")).alias("month"))
        .agg((-F.sum("amount")).alias("change"))
    )
    loan = Window.partitionBy("loan_id")
    by_month = loan.orderBy("month")
    return (
        in_bounded_parts(grants.unionByName(paid, allowMissingColumns=True), "loan_id", decisions.count() + payments.count())
        .select(
            "loan_id",
            F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("owed"),
            F.max("limit_date").over(loan).alias("limit_date"),
            F.max("start").over(loan).alias("start"),
            "month",
            F.lead("month").over(by_month).alias("next"),
        )
        .select("loan_id", "owed", "limit_date", F.greatest("month", "start").alias("first"),
                (F.least(F.coalesce("next", last + 1), last + 1) - 1).alias("until"), "start")
        .filter(F.col("start").isNotNull() & (F.col("first") <= F.col("until")))
        .drop("start")
    )


def _at_month_ends(balances: DataFrame) -> DataFrame:
    """``(month_end, loan_id, owed, bucket)``: each balance repeated for its months, after all shuffles."""
    months = balances.withColumn("month", F.explode(F.sequence("first", "until")))
    ends = months.select(_month_end(F.col("month")).alias("month_end"), "loan_id", "owed", "limit_date")
    return ends.select("month_end", "loan_id", "owed", overdue_bucket(F.datediff("month_end", "limit_date")).alias("bucket"))


def month_end_balances(decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``(month_end, loan_id, owed, bucket)`` for every loan and month end at which it owes money."""
    return _at_month_ends(_balances_until_next_change(decisions, payments, as_of).filter(cents("owed") > 0))


def portfolio_aging_monthly(decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loans that owe money and what they owe, per month end and days overdue."""
    owing = month_end_balances(decisions, payments, as_of)
    return owing.groupBy("month_end", "bucket").agg(F.count(F.lit(1)).alias("loans"), F.sum("owed").alias("balance"))


# States of a loan beside the overdue buckets: before its first month end, and at one where it owes nothing.
NEW, PAID = "new", "paid"


def overdue_migration_monthly(decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many loans moved from each state to each other one between two month ends, and their share of the former.

    A loan's state is its overdue bucket while it owes money, else ``paid``; at
    its first month end it comes from ``new``. Loans that keep their state are
    counted too. A loan's month ends are bounded by the calendar and already
    lie together after its balances are computed.
    """
    ends = _at_month_ends(_balances_until_next_change(decisions, payments, as_of))
    states = ends.select("month_end", "loan_id", F.when(cents("owed") > 0, F.col("bucket")).otherwise(PAID).alias("to_state"))
    before = F.lag("to_state", 1, NEW).over(Window.partitionBy("loan_id").orderBy("month_end"))
    moves = states.withColumn("from_state", before).groupBy("month_end", "from_state", "to_state").agg(F.count(F.lit(1)).alias("loans"))
    share = F.col("loans") / F.sum("loans").over(Window.partitionBy("month_end", "from_state"))
    return moves.withColumn("share", share)


# Loan book.


def loan_book(applications: DataFrame, decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every application with its product, amounts and status.

    The status is the first that holds: ``undecided``, ``rejected``, ``no
    amount`` (approved without one), ``paid``, ``overdue`` before ``as_of``,
    ``current``.
    """
    asked = applications.groupBy(F.col("id").alias("loan_id")).agg(F.max("monto").alias("requested"))
    products = application_products(applications).withColumnRenamed("app_id", "loan_id")
    decided = decisions.groupBy(F.col("solicitud_id").alias("loan_id")).agg(F.bool_or("respuesta").alias("granted"))
    amounts = loan_balances(decisions, payments).select("loan_id", *[F.round(c, 2).alias(c) for c in ("approved", "paid", "balance")], "limit_date")
    status = (
        F.when(F.col("granted").isNull(), "undecided")
        .when(~F.col("granted"), "rejected")
        .when(F.col("approved").isNull(), "no amount")
        .when(F.col("balance") <= 0, "paid")
        .when(F.col("limit_date") < F.lit(as_of), "overdue")
        .otherwise("current")
    )
    book = asked.join(products, "loan_id").join(decided, "loan_id", "left").join(amounts, "loan_id", "left")
    return book.select("loan_id", "product", "requested", "approved", "paid", "balance", "limit_date", status.alias("status"))


def publish_loan_book(
    applications: DataFrame, decisions: DataFrame, payments: DataFrame, lake_root: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Replace the curated loan book and return it as written."""
    write_table(loan_book(applications, decisions, payments, as_of), lake_root, CURATED, LOAN_BOOK)
    return read_table(applications.sparkSession, lake_root, CURATED, LOAN_BOOK)


# Time to repayment.


def repayment_days(decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``(loan_id, days, repaid)``: days from grant to full repayment, or to ``as_of`` for loans not yet repaid.

    A loan is repaid on the first day at whose end its payments reach the
    approved amount; later reversals do not undo that.
    """
    day = F.lit(as_of)
    loans = granted_loans(decisions).filter((F.col("approved") > 0) & (F.col("start_date") <= day))
    daily = (
        distinct_payments(payments, has_loan_and_date() & (F.col("paid_on") <= day) & F.col("amount").isNotNull())
        .groupBy(F.col("loan_id").cast("long").alias("loan_id"), "paid_on")
        .agg(F.sum("amount").alias("amount"))
    )
    so_far = Window.partitionBy("loan_id").orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.withColumn("paid", F.sum("amount").over(so_far))
    reached = sums.join(loans, "loan_id").filter(cents("paid") >= cents("approved")).groupBy("loan_id").agg(F.min("paid_on").alias("repaid_on"))
    days = F.greatest(F.datediff(F.coalesce("repaid_on", day), "start_date"), F.lit(0))
    return loans.join(reached, "loan_id", "left").select("loan_id", days.alias("days"), F.col("repaid_on").isNotNull().alias("repaid"))


def time_to_full_repayment(
    applications: DataFrame, decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Share of each product's loans that are still unpaid after a number of days.

    Loans not repaid by ``as_of`` count as at risk until then and no longer
    (a product-limit estimate). Loans are first counted per product and number
    of days, so what is ordered is bounded by the calendar.
    """
    products = application_products(applications).withColumnRenamed("app_id", "loan_id")
    counts = (
        repayment_days(decisions, payments, as_of).join(products, "loan_id").groupBy("product", "days")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("repaid").alias("repaid"))
    )
    by_days = Window.partitionBy("product").orderBy("days")
    rest = F.sum("loans").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    at_risk = counts.select("product", "days", rest.alias("at_risk"), "repaid").filter("repaid > 0")
    stays = 1 - F.col("repaid") / F.col("at_risk")
    kept = F.sum(F.when(stays > 0, F.log(stays))).over(by_days)  # a product of shares as a sum of logarithms
    nobody = F.max(stays <= 0).over(by_days)
    return at_risk.select("product", "days", "at_risk", "repaid", F.when(nobody, F.lit(0.0)).otherwise(F.exp(kept)).alias("unpaid_share"))


# Runners over a folder of raw tables.


def run_portfolio_aging_monthly(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_aging_monthly(read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS))


def run_overdue_migration_monthly(spark: SparkSession, root: str) -> DataFrame:
    return overdue_migration_monthly(read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS))


def run_loan_book(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    tables = [read_raw(spark, root, t) for t in (APPLICATIONS, DECISIONS, PAYMENTS)]
    return publish_loan_book(*tables, lake_root or new_workspace(spark, "loan-book"))


def run_time_to_full_repayment(spark: SparkSession, root: str) -> DataFrame:
    return time_to_full_repayment(*[read_raw(spark, root, t) for t in (APPLICATIONS, DECISIONS, PAYMENTS)])


# Reference SQL over the raw tables.

_GRANTED = f"""
granted AS (
    SELECT solicitud_id AS loan_id,
           max(CASE WHEN respuesta AND monto_aprobado IS NOT NULL THEN monto_aprobado END) AS approved,
           max(CASE WHEN respuesta THEN {sql.strict_date('fecha_limite')} END) AS limit_date,
           min(CASE WHEN respuesta THEN {sql.strict_date('fecha_aprobado')} END) AS start_date
    FROM solicitudes_procesadas GROUP BY solicitud_id
    HAVING approved IS NOT NULL
)"""

_MONTH_ENDS = f"""
{sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()},
days AS (
    SELECT loan_id, approved, limit_date, CAST(unnest(generate_series(date_trunc('month', start_date), DATE '2021-12-31', INTERVAL 1 MONTH)) AS DATE) AS m
    FROM granted WHERE start_date IS NOT NULL
),
ends AS (SELECT loan_id, approved, limit_date, last_day(m) AS month_end FROM days WHERE last_day(m) <= DATE '2021-12-31'),
monthly AS (
    SELECT loan_id, last_day(paid_on) AS m, sum(cantidad) AS amount FROM distinct_payments
    WHERE loan_id IS NOT NULL AND paid_on IS NOT NULL GROUP BY 1, 2
),
owed AS (
    SELECT e.loan_id, e.month_end, e.limit_date, e.approved - coalesce(sum(p.amount), 0) AS owed
    FROM ends e LEFT JOIN monthly p ON p.loan_id = e.loan_id AND p.m <= e.month_end
    GROUP BY e.loan_id, e.month_end, e.limit_date, e.approved
),
states AS (
    SELECT *, CASE WHEN round(owed * 100) <= 0 THEN 'paid'
                   WHEN limit_date IS NULL OR month_end - limit_date <= 0 THEN 'current' WHEN month_end - limit_date <= 30 THEN '1-30'
                   WHEN month_end - limit_date <= 60 THEN '31-60' WHEN month_end - limit_date <= 90 THEN '61-90' ELSE '91+' END AS state
    FROM owed
)"""

PORTFOLIO_AGING_MONTHLY_SQL = f"""
WITH {_MONTH_ENDS.strip()}
SELECT month_end, state AS bucket, count(*) AS loans, sum(owed) AS balance
FROM states WHERE state <> 'paid'
GROUP BY 1, 2"""

OVERDUE_MIGRATION_MONTHLY_SQL = f"""
WITH {_MONTH_ENDS.strip()},
moves AS (
    SELECT s.month_end, coalesce(b.state, 'new') AS from_state, s.state AS to_state
    FROM states s LEFT JOIN states b ON b.loan_id = s.loan_id AND b.month_end = last_day(s.month_end - INTERVAL 1 MONTH)
)
SELECT m.month_end, m.from_state, m.to_state, count(*) AS loans, count(*) / any_value(t.n) AS share
FROM moves m JOIN (SELECT month_end, from_state, count(*) AS n FROM moves GROUP BY 1, 2) t USING (month_end, from_state)
GROUP BY 1, 2, 3"""

LOAN_BOOK_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()},
asked AS (SELECT id, max(monto) AS requested, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id),
decided AS (SELECT solicitud_id, bool_or(respuesta) AS yes FROM solicitudes_procesadas GROUP BY 1),
paid AS (SELECT loan_id, coalesce(sum(cantidad), 0.0) AS paid FROM distinct_payments WHERE loan_id IS NOT NULL GROUP BY 1)
SELECT a.id AS loan_id, a.product, a.requested, round(g.approved, 2) AS approved,
       CASE WHEN g.loan_id IS NOT NULL THEN round(coalesce(p.paid, 0.0), 2) END AS paid,
       round(g.approved - coalesce(p.paid, 0.0), 2) AS balance, g.limit_date,
       CASE WHEN d.yes IS NULL THEN 'undecided' WHEN NOT d.yes THEN 'rejected' WHEN g.loan_id IS NULL THEN 'no amount'
            WHEN round(g.approved - coalesce(p.paid, 0.0), 2) <= 0 THEN 'paid'
            WHEN g.limit_date < DATE '2021-12-31' THEN 'overdue' ELSE 'current' END AS status
FROM asked a LEFT JOIN decided d ON d.solicitud_id = a.id LEFT JOIN granted g ON g.loan_id = a.id
LEFT JOIN paid p ON p.loan_id = a.id"""

TIME_TO_FULL_REPAYMENT_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()},
products AS (SELECT id, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id),
loans AS (SELECT g.*, p.product FROM granted g JOIN products p ON p.id = g.loan_id
          WHERE approved > 0 AND start_date <= DATE '2021-12-31'),
sums AS (
    SELECT loan_id, paid_on, sum(sum(cantidad)) OVER (PARTITION BY loan_id ORDER BY paid_on) AS paid
    FROM distinct_payments WHERE loan_id IS NOT NULL AND paid_on <= DATE '2021-12-31' GROUP BY loan_id, paid_on
),
reached AS (
    SELECT l.loan_id, min(s.paid_on) AS repaid_on FROM loans l JOIN sums s ON s.loan_id = l.loan_id
    WHERE round(s.paid * 100) >= round(l.approved * 100) GROUP BY 1
),
spans AS (
    SELECT l.product, greatest(coalesce(r.repaid_on, DATE '2021-12-31') - l.start_date, 0) AS days, r.repaid_on IS NOT NULL AS repaid
    FROM loans l LEFT JOIN reached r ON r.loan_id = l.loan_id
),
steps AS (
    SELECT s.product, s.days, count(*) FILTER (WHERE s.repaid) AS repaid,
           sum(count(*)) OVER (PARTITION BY s.product ORDER BY s.days DESC) AS at_risk
    FROM spans s GROUP BY s.product, s.days
),
ordered AS (
    SELECT product, days, at_risk, repaid, list(1 - repaid / at_risk) OVER (PARTITION BY product ORDER BY days) AS shares
    FROM steps WHERE repaid > 0
)
SELECT product, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, repaid, list_product(shares) AS unpaid_share
FROM ordered"""
