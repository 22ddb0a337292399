"""Payment reports over the raw payment feed.

The feed redelivers some slips: rows that share a ``folio`` are exact
copies. Reports that count payments first keep one row per folio with a
``distinct`` over the folio and the fields they need, which Spark plans as a
partial hash aggregate in every task followed by a final one after the
shuffle, so even a slip delivered millions of times costs one row per task.
Loan references and dates are parsed after the deduplication unless a filter
on them can run first.

The revolving credit line that receives a large share of all payments is
never gathered into one task: per-loan numbers come from partial aggregates,
and ordered per-loan results are computed per (loan, day) bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.convert import month_text, parse_date, parse_loan_id
from lendflow.functions.text import normalize_product
from lendflow.operators.aggregates import grouped_quantiles
from lendflow.operators.joins import broadcast_if_small, join_splitting_hot_keys
from lendflow.operators.sequences import gap_days, last_open_before, running_total
from lendflow.plans import sql
from lendflow.sources.parquet import cut_lineage, new_workspace, read_raw, read_table, write_table
from lendflow.sources.tables import APPLICATIONS, CURATED, PAYMENTS


def typed_payments(payments: DataFrame) -> DataFrame:
    """Payments with the parsed loan id, payment date and amount added, where their sources exist."""
    derived = {
        "loan_id": ("prestamo", lambda: parse_loan_id("prestamo")),
        "paid_on": ("fecha", lambda: parse_date("fecha")),
        "amount": ("cantidad", lambda: F.col("cantidad")),
    }
    added = {name: make() for name, (source, make) in derived.items() if source in payments.columns}
    return payments.withColumns(added)


DEFAULT_FIELDS = ("fecha", "cantidad", "prestamo")


def distinct_payments(payments: DataFrame, keep: Column | None = None, fields=DEFAULT_FIELDS) -> DataFrame:
    """One row per folio of the raw feed with the given raw ``fields``, typed, then filtered by ``keep``.

    Rows sharing a folio are exact copies, so the distinct rows of
    ``(folio, *fields)`` are one row per folio. ``distinct`` plans as a hash
    aggregate on those columns only, partial in every task before the shuffle.
    """
    one = payments.select("folio", *fields).distinct()
    typed = typed_payments(one)
    return typed if keep is None else typed.filter(keep)


def has_loan() -> Column:
    return F.col("loan_id").isNotNull()


def has_loan_and_date() -> Column:
    return F.col("loan_id").isNotNull() & F.col("paid_on").isNotNull()


def smallest_text(col: Column) -> Column:
    """Aggregate: the smallest non-NULL text of a group, in binary order.

    For columns with a handful of distinct values per group (products), the
    set of distinct values stays tiny however many rows the group has, and
    collecting it keeps the aggregate hash-based; a plain ``min`` on text
    makes Spark sort the whole input instead.
    """
    return F.array_min(F.collect_set(col))


def application_products(applications: DataFrame) -> DataFrame:
    """Product of each application id: the smallest normalised product over its rows."""
    return applications.groupBy(F.col("id").alias("app_id")).agg(
        smallest_text(normalize_product("producto")).alias("product")
    )


def loan_payment_totals(payments: DataFrame) -> DataFrame:
    """Per loan: distinct payments, amount paid, first and last payment date."""
    return (
        distinct_payments(payments, has_loan())
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"),
            F.min("paid_on").alias("first_paid"),
            F.max("paid_on").alias("last_paid"),
        )
    )


def cumulative_payments_per_loan(payments: DataFrame) -> DataFrame:
    """Running total paid on each loan, payment by payment, in (date, folio) order."""
    dp = distinct_payments(payments, has_loan_and_date()).select("folio", "loan_id", "paid_on", "amount")
    return running_total(dp, ["loan_id"], "paid_on", "folio", "amount", "cumulative").select(
        "folio", "loan_id", "paid_on", "amount", "cumulative"
    )


def payment_gaps(payments: DataFrame) -> DataFrame:
    """Days between consecutive payments of the same loan; NULL for its first payment."""
    dp = distinct_payments(payments, has_loan_and_date(), fields=("fecha", "prestamo")).select("folio", "loan_id", "paid_on")
    return gap_days(dp, ["loan_id"], "paid_on", "folio", "gap_days").select("folio", "loan_id", "paid_on", "gap_days")


def reversed_payments(payments: DataFrame) -> DataFrame:
    """Each reversal (an amount below 0) with the payment it takes back, NULL when there is none.

    A reversal takes back its loan's latest earlier payment of the same amount
    in cents that no other reversal has taken back. Only amounts that a loan has
    reversed at all are put in order.
    """
    known = has_loan_and_date() & F.col("amount").isNotNull()
    slips = distinct_payments(payments, known).select(
        "folio", "loan_id", "paid_on", "amount", F.round(F.abs("amount") * 100).cast("long").alias("cents"), (F.col("amount") < 0).alias("reverses")
    )
    reversed_amounts = slips.filter("reverses").select("loan_id", "cents").distinct()
    candidates = slips.join(reversed_amounts, ["loan_id", "cents"], "left_semi")
    matched = last_open_before(candidates, ["loan_id", "cents"], "paid_on", "folio", "reverses", "reversed_folio")
    return matched.select("folio", "loan_id", "paid_on", "amount", "reversed_folio")


def payment_counts_per_loan(payments: DataFrame) -> DataFrame:
    """Distinct payments per readable loan id."""
    return (
        distinct_payments(payments, has_loan(), fields=("prestamo",))
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def heavy_hitter_loans(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Loans that receive at least ``min_share`` of all distinct payments with a loan id.

    Counts are exact. The total is a scalar subquery over the same per-loan
    counts, so Spark computes the counts once and reuses the exchange.
    """
    counts = payment_counts_per_loan(payments)
    total = counts.select(F.sum("payments")).scalar()
    return counts.filter(F.col("payments") >= F.lit(min_share) * total).select("loan_id", "payments")


def top_loans_by_payment_count(payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` loans with the most distinct payments, ties to the smaller id."""
    top = payment_counts_per_loan(payments).orderBy(F.desc("payments"), F.asc("loan_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("payments"), F.asc("loan_id")))
    return top.select(rank.cast("int").alias("rank"), "loan_id", "payments")


def orphan_payments(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct payments whose loan reference is unreadable or names no application.

    The loan ids without an application are found on the per-loan level
    (one row per loan id, from partial aggregates); payments then meet only
    that set, broadcast when a bounded count proves it small, so the hot loan
    is never shuffled against the application ids.
    """
    dp = distinct_payments(payments, fields=("prestamo",)).select("folio", "prestamo", "loan_id")
    loans = dp.filter(has_loan()).select("loan_id").distinct()
    ids = applications.select(F.col("id").alias("app_id")).distinct()
    unknown = cut_lineage(loans.join(ids, loans["loan_id"] == ids["app_id"], "left_anti"))
    unreadable = dp.filter(F.col("loan_id").isNull()).withColumn("reason", F.lit("unreadable"))
    unmatched = dp.join(broadcast_if_small(unknown), "loan_id", "left_semi").withColumn("reason", F.lit("unknown"))
    return unreadable.unionByName(unmatched).select("folio", "prestamo", "reason")


def payments_by_channel_month(payments: DataFrame) -> DataFrame:
    """Distinct payments and amount per channel and month of arrival."""
    return (
        distinct_payments(payments, fields=("cantidad", "canal", "recibido"))
        .groupBy("canal", month_text("recibido").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )


def monthly_payments_by_product(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct payments and amount per month of payment and loan product.

    Payments are first reduced to one row per (loan, month), so the join with
    the products moves loans, not payments, and the hot loan is one row per
    month like any other.
    """
    per_loan_month = (
        distinct_payments(payments, has_loan_and_date())
        .groupBy("loan_id", month_text("paid_on").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    products = application_products(applications)
    joined = per_loan_month.join(products, per_loan_month["loan_id"] == products["app_id"], "left")
    return joined.groupBy("month", "product").agg(
        F.sum("payments").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


def payment_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Count, median, 90th and 99th percentile of the amounts of distinct payments."""
    dp = distinct_payments(payments, fields=("cantidad",)).select("amount")
    return grouped_quantiles(dp, [], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], count_name="n")


# Validation of the arriving feed.

# Checks in the order they are reported: the first failing one is the reason.
PAYMENT_CHECKS = (("loan_id", "loan_id"), ("date", "paid_on"), ("amount", "amount"))


def payment_rejection_reason(checks=PAYMENT_CHECKS) -> Column:
    """The first check whose typed column is NULL, or NULL when all pass."""
    reason = F.lit(None).cast("string")
    for name, column in reversed(checks):
        failed = F.col(column).isNull()
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def checked_payments(payments: DataFrame) -> DataFrame:
    """Every raw payment row, copies included, typed and with its rejection reason."""
    return typed_payments(payments).withColumn("reason", payment_rejection_reason())


def validate_payments(payments: DataFrame, lake_root: str) -> DataFrame:
    """Write passing rows to the typed table and failing rows to a quarantine.

    Returns the quarantine as written: one row per failing row with its reason.
    Both writes are plain projections of the feed, so they need no shuffle.
    """
    checked = checked_payments(payments)
    passed = checked.filter(F.col("reason").isNull()).select(
        "folio",
        F.col("paid_on").alias("FECHA_PAGO"),
        F.col("amount").cast("float").alias("CANTIDAD"),
        F.col("loan_id").alias("SOLICITUD_ID"),
    )
    write_table(passed, lake_root, CURATED, "prestamos_pagos_validados")
    write_table(checked.filter(F.col("reason").isNotNull()).select("folio", "reason"), lake_root, CURATED, "prestamos_pagos_cuarentena")
    return read_table(passed.sparkSession, lake_root, CURATED, "prestamos_pagos_cuarentena")


# Anomaly scores.


def payment_anomaly_scores(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Score each distinct payment by how far its amount sits from its loan's and channel's norm.

    ``loan_z`` and ``channel_z`` are z-scores of the amount against all
    distinct payments of the same loan and of the same channel;
    ``share_of_request`` relates the amount to the largest amount requested
    for the loan. ``score`` is the larger absolute z-score (NULL when neither
    exists), so higher means more unusual. Loan and channel statistics are
    aggregates joined back; the channel table is tiny and broadcast, and loans
    holding a large share of the payments are joined by broadcast so their
    payments never move.
    """
    dp = distinct_payments(payments, fields=("cantidad", "prestamo", "canal")).select("folio", "loan_id", "canal", "amount")
    dp = cut_lineage(dp)
    loan_stats = (
        dp.filter(has_loan())
        .groupBy("loan_id")
        .agg(F.avg("amount").alias("loan_mean"), F.stddev_samp("amount").alias("loan_sd"))
    )
    channel_stats = dp.groupBy("canal").agg(F.avg("amount").alias("channel_mean"), F.stddev_samp("amount").alias("channel_sd"))
    requested = applications.groupBy(F.col("id").alias("loan_id")).agg(F.max("monto").alias("requested"))
    per_loan = loan_stats.join(requested, "loan_id", "left")
    scored = join_splitting_hot_keys(dp, per_loan, "loan_id", other_has_unique_keys=True).join(
        broadcast_if_small(channel_stats, 10_000), "canal", "left"
    )

    def z(mean: str, sd: str) -> Column:
        return F.when(F.col(sd) > 0, (F.col("amount") - F.col(mean)) / F.col(sd))

    return scored.select(
        "folio",
        "loan_id",
        "canal",
        "amount",
        z("loan_mean", "loan_sd").alias("loan_z"),
        z("channel_mean", "channel_sd").alias("channel_z"),
        F.when(F.col("requested") > 0, F.col("amount") / F.col("requested")).alias("share_of_request"),
        F.greatest(F.abs(z("loan_mean", "loan_sd")), F.abs(z("channel_mean", "channel_sd"))).alias("score"),
    )


# Runners over a folder of raw tables.


def run_loan_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return loan_payment_totals(read_raw(spark, root, PAYMENTS))


def run_cumulative_payments_per_loan(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_payments_per_loan(read_raw(spark, root, PAYMENTS))


def run_reversed_payments(spark: SparkSession, root: str) -> DataFrame:
    return reversed_payments(read_raw(spark, root, PAYMENTS))


def run_payment_gaps(spark: SparkSession, root: str) -> DataFrame:
    return payment_gaps(read_raw(spark, root, PAYMENTS))


def run_heavy_hitter_loans(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_loans(read_raw(spark, root, PAYMENTS))


def run_top_loans_by_payment_count(spark: SparkSession, root: str) -> DataFrame:
    return top_loans_by_payment_count(read_raw(spark, root, PAYMENTS))


def run_orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    return orphan_payments(read_raw(spark, root, PAYMENTS), read_raw(spark, root, APPLICATIONS))


def run_payments_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    return payments_by_channel_month(read_raw(spark, root, PAYMENTS))


def run_monthly_payments_by_product(spark: SparkSession, root: str) -> DataFrame:
    return monthly_payments_by_product(read_raw(spark, root, PAYMENTS), read_raw(spark, root, APPLICATIONS))


def run_payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return payment_amount_quantiles(read_raw(spark, root, PAYMENTS))


def run_validate_payments(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake = lake_root or new_workspace(spark, "validate-payments")
    return validate_payments(read_raw(spark, root, PAYMENTS), lake)


def run_payment_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return payment_anomaly_scores(read_raw(spark, root, PAYMENTS), read_raw(spark, root, APPLICATIONS))


# Reference SQL over the raw tables.

LOAN_PAYMENT_TOTALS_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}
SELECT loan_id, count(*) AS payments, coalesce(sum(cantidad), 0.0) AS paid,
       min(paid_on) AS first_paid, max(paid_on) AS last_paid
FROM distinct_payments WHERE loan_id IS NOT NULL
GROUP BY loan_id"""

CUMULATIVE_PAYMENTS_PER_LOAN_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}
SELECT folio, loan_id, paid_on, cantidad AS amount,
       coalesce(sum(cantidad) OVER (PARTITION BY loan_id ORDER BY paid_on, folio
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cumulative
FROM distinct_payments WHERE loan_id IS NOT NULL AND paid_on IS NOT NULL"""

PAYMENT_GAPS_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}
SELECT folio, loan_id, paid_on,
       CAST(paid_on - lag(paid_on) OVER (PARTITION BY loan_id ORDER BY paid_on, folio) AS INTEGER) AS gap_days
FROM distinct_payments WHERE loan_id IS NOT NULL AND paid_on IS NOT NULL"""

HEAVY_HITTER_LOANS_EXACT_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
counts AS (SELECT loan_id, count(*) AS payments FROM distinct_payments WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT loan_id, payments FROM counts
WHERE payments >= 0.01 * (SELECT sum(payments) FROM counts)"""

TOP_LOANS_BY_PAYMENT_COUNT_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
counts AS (SELECT loan_id, count(*) AS payments FROM distinct_payments WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, loan_id) AS INTEGER) AS rank, loan_id, payments
FROM counts ORDER BY payments DESC, loan_id LIMIT 10"""

ORPHAN_PAYMENTS_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}
SELECT folio, prestamo, CASE WHEN loan_id IS NULL THEN 'unreadable' ELSE 'unknown' END AS reason
FROM distinct_payments
WHERE loan_id IS NULL OR loan_id NOT IN (SELECT id FROM solicitudes)"""

PAYMENTS_BY_CHANNEL_MONTH_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}
SELECT canal, strftime(recibido, '%Y-%m') AS month, count(*) AS payments, coalesce(sum(cantidad), 0.0) AS amount
FROM distinct_payments GROUP BY 1, 2"""

MONTHLY_PAYMENTS_BY_PRODUCT_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
products AS (SELECT id, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id)
SELECT strftime(p.paid_on, '%Y-%m') AS month, a.product, count(*) AS payments,
       coalesce(sum(p.cantidad), 0.0) AS amount
FROM distinct_payments p LEFT JOIN products a ON p.loan_id = a.id
WHERE p.loan_id IS NOT NULL AND p.paid_on IS NOT NULL
GROUP BY 1, 2"""

VALIDATE_PAYMENTS_SQL = f"""
SELECT folio,
       CASE WHEN {sql.loan_id('prestamo')} IS NULL THEN 'loan_id'
            WHEN {sql.strict_date('fecha')} IS NULL THEN 'date'
            WHEN cantidad IS NULL THEN 'amount' END AS reason
FROM pagos
WHERE {sql.loan_id('prestamo')} IS NULL OR {sql.strict_date('fecha')} IS NULL OR cantidad IS NULL"""


def payment_channel_mix_by_product(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct payments and amount per product, year of payment and channel, with each channel's share.

    Payments are reduced to one row per (loan, year, channel) before they meet
    the products; the share is taken over the small per-(product, year) table.
    """
    per_loan = (
        distinct_payments(payments, has_loan_and_date(), fields=("fecha", "cantidad", "prestamo", "canal"))
        .groupBy("loan_id", F.year("paid_on").alias("year"), "canal")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    products = application_products(applications)
    mix = (
        per_loan.join(products, per_loan["loan_id"] == products["app_id"], "left")
        .groupBy("product", "year", "canal")
        .agg(F.sum("payments").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )
    in_product_year = Window.partitionBy("product", "year")
    return mix.withColumn("share", F.col("payments") / F.sum("payments").over(in_product_year))


def run_payment_channel_mix_by_product(spark: SparkSession, root: str) -> DataFrame:
    return payment_channel_mix_by_product(read_raw(spark, root, PAYMENTS), read_raw(spark, root, APPLICATIONS))


PAYMENT_CHANNEL_MIX_BY_PRODUCT_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
products AS (SELECT id, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id),
mix AS (
    SELECT a.product, CAST(year(p.paid_on) AS INTEGER) AS year, p.canal, count(*) AS payments,
           coalesce(sum(p.cantidad), 0.0) AS amount
    FROM distinct_payments p LEFT JOIN products a ON p.loan_id = a.id
    WHERE p.loan_id IS NOT NULL AND p.paid_on IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, payments / sum(payments) OVER (PARTITION BY product, year) AS share FROM mix"""

# A reversal's payment is the latest one from which payments and reversals up to the reversal cancel out.
REVERSED_PAYMENTS_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()},
slips AS (
    SELECT folio, loan_id, paid_on, cantidad AS amount, round(abs(cantidad) * 100) AS cents, CASE WHEN cantidad < 0 THEN -1 ELSE 1 END AS step
    FROM distinct_payments WHERE loan_id IS NOT NULL AND paid_on IS NOT NULL AND cantidad IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER w AS n, sum(step) OVER w AS after, sum(step) OVER w - step AS before
    FROM slips WINDOW w AS (PARTITION BY loan_id, cents ORDER BY paid_on, folio)
)
SELECT r.folio, r.loan_id, r.paid_on, r.amount, max_by(p.folio, p.n) AS reversed_folio
FROM ordered r LEFT JOIN ordered p ON p.loan_id = r.loan_id AND p.cents = r.cents AND p.n < r.n AND p.step = 1 AND p.before = r.after
WHERE r.step = -1
GROUP BY 1, 2, 3, 4"""
