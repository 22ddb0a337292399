"""Loan, decision and application reports.

Products are grouped two ways, as each report needs: exactly as curated
(accents folded only), or normalised (also trimmed and lower-cased) so that
``'BÁSICO'``, ``' básico'`` and ``'Básico'`` meet. When an application id
appears on several rows, its product is the smallest normalised value.

Per-product results never rely on a window partitioned by product: with a
handful of products that would put a fifth of the data in one task. Ranks,
quantiles and sums come from aggregates, which combine partial results from
every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.convert import month_text, parse_date
from lendflow.functions.text import fold_accents, normalize_product, strip_honorific
from lendflow.operators.aggregates import grouped_quantiles
from lendflow.operators.joins import broadcast_if_small
from lendflow.operators.sampling import keep_with_probability
from lendflow.plans import sql
from lendflow.plans.enrich import applications_expanded_from
from lendflow.plans.payments import application_products, loan_payment_totals, smallest_text
from lendflow.sources.parquet import new_workspace, read_raw, read_table, write_table
from lendflow.sources.tables import APPLICATIONS, CURATED, DECISIONS, PAYMENTS

# Products reported as columns of the yearly pivot, in column order.
PIVOT_PRODUCTS = ("basico", "nomina", "vivienda", "pyme", "auto")
DEFAULT_AS_OF = dt.date(2021, 12, 31)


# Balances and overdue loans.


def granted_loans(decisions: DataFrame) -> DataFrame:
    """Per granted loan: the largest approved amount, the latest approved limit date and the first approval date.

    A loan is granted when a decision approves it with a non-NULL amount.
    """
    approved = F.col("respuesta")
    return (
        decisions.groupBy(F.col("solicitud_id").alias("loan_id"))
        .agg(
            F.max(F.when(approved & F.col("monto_aprobado").isNotNull(), F.col("monto_aprobado"))).alias("approved"),
            F.max(F.when(approved, parse_date("fecha_limite"))).alias("limit_date"),
            F.min(F.when(approved, parse_date("fecha_aprobado"))).alias("start_date"),
        )
        .filter(F.col("approved").isNotNull())
    )


def loan_balances(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved amount, amount paid and outstanding balance per granted loan."""
    granted = granted_loans(decisions)
    paid = loan_payment_totals(payments).select(F.col("loan_id").alias("paid_loan"), "paid")
    joined = granted.join(paid, granted["loan_id"] == paid["paid_loan"], "left")
    return joined.select(
        "loan_id",
        "approved",
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
        (F.col("approved") - F.coalesce("paid", F.lit(0.0))).alias("balance"),
        "limit_date",
    )


def overdue_loans(decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Granted loans with a positive balance whose approved limit date is before ``as_of``."""
    day = F.lit(as_of)
    return (
        loan_balances(decisions, payments)
        .filter((F.col("balance") > 0) & (F.col("limit_date") < day))
        .select("loan_id", "limit_date", "balance", F.datediff(day, F.col("limit_date")).alias("days_overdue"))
    )


# Decisions.


def approval_rate_by_product(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """Decisions, approvals and approval rate per normalised product of the decided application."""
    products = application_products(applications)
    joined = decisions.join(products, decisions["solicitud_id"] == products["app_id"], "inner")
    return (
        joined.groupBy("product")
        .agg(F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("respuesta")).alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("decisions"))
    )


def approval_rate_by_month(decisions: DataFrame) -> DataFrame:
    """Decisions, approvals and approval rate per month of the decision date."""
    return (
        decisions.select(month_text(parse_date("fecha_aprobado")).alias("month"), "respuesta")
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("respuesta")).alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("decisions"))
    )


def _latency(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("FECHA_APROBADO").isNotNull() & F.col("FECHA_SOLICITUD").isNotNull()).select(
        "PRODUCTO", F.datediff("FECHA_APROBADO", "FECHA_SOLICITUD").alias("days")
    )


def decision_latency_by_product(expanded: DataFrame) -> DataFrame:
    """Days from request to decision per curated product: count, min, max, mean."""
    return (
        _latency(expanded)
        .groupBy("PRODUCTO")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.avg("days").alias("avg_days"),
        )
    )


def decision_latency_quantiles(expanded: DataFrame) -> DataFrame:
    """Median and 90th percentile of days from request to decision per curated product."""
    return grouped_quantiles(_latency(expanded), ["PRODUCTO"], "days", [0.5, 0.9], ["p50_days", "p90_days"])


def requested_vs_approved_by_product(expanded: DataFrame) -> DataFrame:
    """Money requested against money approved per curated product, rejections included."""
    return (
        expanded.groupBy("PRODUCTO")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("MONTO_SOLICITADO").alias("requested"),
            F.sum(F.col("MONTO_APROBADO").cast("double")).alias("approved"),
        )
        .withColumn(
            "approved_share",
            F.when(F.col("requested") != 0, F.col("approved") / F.col("requested")),
        )
    )


def monthly_disbursements(expanded: DataFrame) -> DataFrame:
    """Loans granted and money lent per month of approval."""
    return (
        expanded.filter((F.col("MONTO_APROBADO") > 0) & F.col("FECHA_APROBADO").isNotNull())
        .groupBy(month_text("FECHA_APROBADO").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col("MONTO_APROBADO").cast("double")).alias("amount"))
    )


def approved_amount_pivot(expanded: DataFrame, products=PIVOT_PRODUCTS) -> DataFrame:
    """Approved money per year of approval, one column per product.

    The pivot values are given, so Spark needs no pass to discover them and
    plans one aggregate.
    """
    rows = expanded.filter(F.col("FECHA_APROBADO").isNotNull()).select(
        F.year("FECHA_APROBADO").alias("year"),
        F.lower(F.trim("PRODUCTO")).alias("product"),
        F.col("MONTO_APROBADO").cast("double").alias("amount"),
    )
    pivot = rows.filter(F.col("product").isin(*products)).groupBy("year").pivot("product", list(products)).sum("amount")
    return pivot.select("year", *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in products])


# Applications.


def product_year_rate_rollup(applications: DataFrame) -> DataFrame:
    """Mean rate by normalised product and year, with product subtotals and a grand total."""
    rows = applications.filter(F.col("taza").isNotNull()).select(
        normalize_product("producto").alias("product"),
        F.year(parse_date("fecha")).alias("year"),
        "taza",
    )
    level = (
        F.when(F.col("gid") == 0, "product_year").when(F.col("gid") == 1, "product").otherwise("all")
    )
    return (
        rows.rollup("product", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("taza").alias("avg_rate"), F.grouping_id().alias("gid"))
        .select(level.alias("level"), "product", "year", "n", "avg_rate")
    )


def rate_quantiles_by_product(applications: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the rate per normalised product."""
    rows = applications.filter(F.col("taza").isNotNull()).select(
        normalize_product("producto").alias("product"), "taza"
    )
    return grouped_quantiles(rows, ["product"], "taza", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], count_name=None)


def rate_rank_within_product(applications: DataFrame) -> DataFrame:
    """Dense rank of each application's rate within its normalised product, highest first.

    The rank of a rate is computed once per distinct (product, rate) pair, a
    table bounded by the number of rates on offer, and joined back; the
    applications themselves are never ordered.
    """
    rows = (
        applications.filter(F.col("taza").isNotNull())
        .select("id", normalize_product("producto").alias("product"), "taza")
        .distinct()
    )
    rates = rows.select(F.col("product").alias("r_product"), F.col("taza").alias("r_taza")).distinct()
    ranked = rates.withColumn(
        "rate_rank", F.dense_rank().over(Window.partitionBy("r_product").orderBy(F.desc("r_taza"))).cast("int")
    )
    on = F.col("product").eqNullSafe(F.col("r_product")) & (F.col("taza") == F.col("r_taza"))
    return rows.join(broadcast_if_small(ranked), on).select("id", "product", "taza", "rate_rank")


def applicant_name(col) -> Column:
    """Applicant as written, accents folded and one title removed; case and spaces kept."""
    return strip_honorific(fold_accents(col))


def top_applicants_by_requested(applications: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` applicants requesting the most money over distinct application rows."""
    rows = applications.distinct().select(applicant_name("solicitante").alias("applicant"), "id", "monto")
    per_app = rows.filter(F.col("applicant").isNotNull()).groupBy("applicant", "id").agg(F.sum("monto").alias("monto"))
    per_applicant = per_app.groupBy("applicant").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("monto").alias("requested")
    )
    order = [F.desc("requested"), F.asc("applicant")]
    top = per_applicant.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "applicant", "applications", "requested")


def stratified_application_sample(applications: DataFrame, fraction: float = 0.01, seed: int = 20160101) -> DataFrame:
    """A uniform sample of application ids, each kept independently with ``fraction``.

    The decision hashes the id with the seed, so it is the same on every run
    and for every row of an id; rows are filtered before anything is shuffled.
    """
    kept = applications.filter(keep_with_probability(F.col("id"), fraction, seed))
    return kept.groupBy("id").agg(smallest_text(normalize_product("producto")).alias("product"))


def undecided_applications(applications: DataFrame, decisions: DataFrame) -> DataFrame:
    """Distinct application ids that no decision names."""
    ids = applications.select("id").distinct()
    decided = decisions.select(F.col("solicitud_id").alias("id"))
    return ids.join(decided, "id", "left_anti")


def orphan_decisions(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """Decision rows naming an application id that does not exist, repeats kept."""
    ids = applications.select(F.col("id").alias("__app_id"))
    return decisions.join(ids, decisions["solicitud_id"] == ids["__app_id"], "left_anti")


# Checks in the order they are reported: the first failing one is the reason.
APPLICATION_CHECKS = ("fecha", "producto", "taza")


def application_rejection_reason() -> Column:
    """The first failing check of a raw application row, NULL when it passes."""
    bad_date = parse_date("fecha").isNull()
    bad_product = F.col("producto").isNull() | (F.trim("producto") == F.lit(""))
    bad_rate = F.col("taza").isNull() | ~(F.col("taza") > 0)
    return (
        F.when(bad_date, F.lit("fecha"))
        .when(bad_product, F.lit("producto"))
        .when(bad_rate, F.lit("taza"))
    )


def validate_applications(applications: DataFrame, lake_root: str) -> DataFrame:
    """Write rows fit for rate and product reports to the curated layer, the rest to a quarantine.

    Returns the quarantine as written: one row per failing row with its reason.
    """
    checked = applications.withColumn("reason", application_rejection_reason())
    write_table(checked.filter(F.col("reason").isNull()).drop("reason"), lake_root, CURATED, "prestamos_solicitudes_validas")
    write_table(checked.filter(F.col("reason").isNotNull()).select("id", "reason"), lake_root, CURATED, "prestamos_solicitudes_cuarentena")
    return read_table(applications.sparkSession, lake_root, CURATED, "prestamos_solicitudes_cuarentena")


# Runners over a folder of raw tables.


def run_loan_balances(spark: SparkSession, root: str) -> DataFrame:
    return loan_balances(read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS)).drop("limit_date")


def run_overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    return overdue_loans(read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS))


def run_approval_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return approval_rate_by_product(read_raw(spark, root, DECISIONS), read_raw(spark, root, APPLICATIONS))


def run_approval_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approval_rate_by_month(read_raw(spark, root, DECISIONS))


def run_decision_latency_by_product(spark: SparkSession, root: str) -> DataFrame:
    return decision_latency_by_product(applications_expanded_from(spark, root))


def run_decision_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return decision_latency_quantiles(applications_expanded_from(spark, root))


def run_requested_vs_approved_by_product(spark: SparkSession, root: str) -> DataFrame:
    return requested_vs_approved_by_product(applications_expanded_from(spark, root))


def run_monthly_disbursements(spark: SparkSession, root: str) -> DataFrame:
    return monthly_disbursements(applications_expanded_from(spark, root))


def run_approved_amount_pivot(spark: SparkSession, root: str) -> DataFrame:
    return approved_amount_pivot(applications_expanded_from(spark, root))


def run_product_year_rate_rollup(spark: SparkSession, root: str) -> DataFrame:
    return product_year_rate_rollup(read_raw(spark, root, APPLICATIONS))


def run_rate_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    return rate_quantiles_by_product(read_raw(spark, root, APPLICATIONS))


def run_rate_rank_within_product(spark: SparkSession, root: str) -> DataFrame:
    return rate_rank_within_product(read_raw(spark, root, APPLICATIONS))


def run_top_applicants_by_requested(spark: SparkSession, root: str) -> DataFrame:
    return top_applicants_by_requested(read_raw(spark, root, APPLICATIONS))


def run_stratified_application_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_application_sample(read_raw(spark, root, APPLICATIONS))


def run_undecided_applications(spark: SparkSession, root: str) -> DataFrame:
    return undecided_applications(read_raw(spark, root, APPLICATIONS), read_raw(spark, root, DECISIONS))


def run_orphan_decisions(spark: SparkSession, root: str) -> DataFrame:
    return orphan_decisions(read_raw(spark, root, DECISIONS), read_raw(spark, root, APPLICATIONS))


def run_validate_applications(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake = lake_root or new_workspace(spark, "validate-applications")
    return validate_applications(read_raw(spark, root, APPLICATIONS), lake)


# Reference SQL over the raw tables.

_GRANTED = f"""
granted AS (
    SELECT solicitud_id AS loan_id,
           max(CASE WHEN respuesta AND monto_aprobado IS NOT NULL THEN monto_aprobado END) AS approved,
           max(CASE WHEN respuesta THEN {sql.strict_date('fecha_limite')} END) AS limit_date
    FROM solicitudes_procesadas GROUP BY solicitud_id
    HAVING approved IS NOT NULL
),
paid AS (
    SELECT loan_id, coalesce(sum(cantidad), 0.0) AS paid FROM distinct_payments
    WHERE loan_id IS NOT NULL GROUP BY loan_id
),
balances AS (
    SELECT g.loan_id, g.approved, coalesce(p.paid, 0.0) AS paid,
           g.approved - coalesce(p.paid, 0.0) AS balance, g.limit_date
    FROM granted g LEFT JOIN paid p ON g.loan_id = p.loan_id
)"""

LOAN_BALANCES_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()}
SELECT loan_id, approved, paid, balance FROM balances"""

OVERDUE_LOANS_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()}
SELECT loan_id, limit_date, balance, CAST(DATE '2021-12-31' - limit_date AS INTEGER) AS days_overdue
FROM balances WHERE balance > 0 AND limit_date < DATE '2021-12-31'"""

_PRODUCTS = f"products AS (SELECT id, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id)"

APPROVAL_RATE_BY_PRODUCT_SQL = f"""
WITH {_PRODUCTS}
SELECT p.product, count(*) AS decisions, count(*) FILTER (WHERE d.respuesta) AS approved,
       count(*) FILTER (WHERE d.respuesta) / count(*) AS approval_rate
FROM solicitudes_procesadas d JOIN products p ON d.solicitud_id = p.id
GROUP BY p.product"""

APPROVAL_RATE_BY_MONTH_SQL = f"""
SELECT strftime({sql.strict_date('fecha_aprobado')}, '%Y-%m') AS month, count(*) AS decisions,
       count(*) FILTER (WHERE respuesta) AS approved,
       count(*) FILTER (WHERE respuesta) / count(*) AS approval_rate
FROM solicitudes_procesadas
WHERE {sql.strict_date('fecha_aprobado')} IS NOT NULL
GROUP BY 1"""

_EXPANDED = f"expanded AS ({sql.APPLICATIONS_EXPANDED_EXPR})"

DECISION_LATENCY_BY_PRODUCT_SQL = f"""
WITH {_EXPANDED}
SELECT PRODUCTO, count(*) AS n, min(FECHA_APROBADO - FECHA_SOLICITUD) AS min_days,
       max(FECHA_APROBADO - FECHA_SOLICITUD) AS max_days, avg(FECHA_APROBADO - FECHA_SOLICITUD) AS avg_days
FROM expanded WHERE FECHA_APROBADO IS NOT NULL AND FECHA_SOLICITUD IS NOT NULL
GROUP BY PRODUCTO"""

REQUESTED_VS_APPROVED_BY_PRODUCT_SQL = f"""
WITH {_EXPANDED}
SELECT PRODUCTO, count(*) AS n, sum(MONTO_SOLICITADO) AS requested,
       sum(CAST(MONTO_APROBADO AS DOUBLE)) AS approved,
       CASE WHEN sum(MONTO_SOLICITADO) <> 0 THEN sum(CAST(MONTO_APROBADO AS DOUBLE)) / sum(MONTO_SOLICITADO) END
           AS approved_share
FROM expanded GROUP BY PRODUCTO"""

MONTHLY_DISBURSEMENTS_SQL = f"""
WITH {_EXPANDED}
SELECT strftime(FECHA_APROBADO, '%Y-%m') AS month, count(*) AS loans, sum(CAST(MONTO_APROBADO AS DOUBLE)) AS amount
FROM expanded WHERE MONTO_APROBADO > 0 AND FECHA_APROBADO IS NOT NULL
GROUP BY 1"""

APPROVED_AMOUNT_PIVOT_SQL = f"""
WITH {_EXPANDED},
rows AS (
    SELECT CAST(year(FECHA_APROBADO) AS INTEGER) AS year, lower(trim(PRODUCTO, ' ')) AS product,
           CAST(MONTO_APROBADO AS DOUBLE) AS amount
    FROM expanded WHERE FECHA_APROBADO IS NOT NULL
)
SELECT year,
       coalesce(sum(amount) FILTER (WHERE product = 'basico'), 0.0) AS basico,
       coalesce(sum(amount) FILTER (WHERE product = 'nomina'), 0.0) AS nomina,
       coalesce(sum(amount) FILTER (WHERE product = 'vivienda'), 0.0) AS vivienda,
       coalesce(sum(amount) FILTER (WHERE product = 'pyme'), 0.0) AS pyme,
       coalesce(sum(amount) FILTER (WHERE product = 'auto'), 0.0) AS auto
FROM rows WHERE product IN ('basico', 'nomina', 'vivienda', 'pyme', 'auto')
GROUP BY year"""

PRODUCT_YEAR_RATE_ROLLUP_SQL = f"""
WITH rows AS (
    SELECT {sql.product_key('producto')} AS product, CAST(year({sql.strict_date('fecha')}) AS INTEGER) AS year, taza
    FROM solicitudes WHERE taza IS NOT NULL
)
SELECT 'product_year' AS level, product, year, count(*) AS n, avg(taza) AS avg_rate FROM rows GROUP BY product, year
UNION ALL
SELECT 'product', product, NULL, count(*), avg(taza) FROM rows GROUP BY product
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(taza) FROM rows"""

RATE_RANK_WITHIN_PRODUCT_SQL = f"""
WITH rows AS (
    SELECT DISTINCT id, {sql.product_key('producto')} AS product, taza FROM solicitudes WHERE taza IS NOT NULL
)
SELECT id, product, taza, CAST(dense_rank() OVER (PARTITION BY product ORDER BY taza DESC) AS INTEGER) AS rate_rank
FROM rows"""

TOP_APPLICANTS_BY_REQUESTED_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM solicitudes),
per AS (
    SELECT {sql.untitle(sql.fold('solicitante'))} AS applicant, count(DISTINCT id) AS applications,
           sum(monto) AS requested
    FROM rows WHERE solicitante IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY requested DESC, applicant) AS INTEGER) AS rank, applicant, applications,
       CAST(requested AS BIGINT) AS requested
FROM per ORDER BY requested DESC, applicant LIMIT 20"""

UNDECIDED_APPLICATIONS_SQL = """
SELECT DISTINCT id FROM solicitudes
WHERE id NOT IN (SELECT solicitud_id FROM solicitudes_procesadas)"""

ORPHAN_DECISIONS_SQL = """
SELECT * FROM solicitudes_procesadas
WHERE solicitud_id NOT IN (SELECT id FROM solicitudes)"""

VALIDATE_APPLICATIONS_SQL = f"""
SELECT id,
       CASE WHEN {sql.strict_date('fecha')} IS NULL THEN 'fecha'
            WHEN producto IS NULL OR trim(producto, ' ') = '' THEN 'producto'
            ELSE 'taza' END AS reason
FROM solicitudes
WHERE {sql.strict_date('fecha')} IS NULL OR producto IS NULL OR trim(producto, ' ') = ''
   OR taza IS NULL OR NOT (taza > 0)"""


# Portfolio quality.


def product_delinquency_rate(
    decisions: DataFrame, payments: DataFrame, applications: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per normalised product: granted loans, loans overdue as of ``as_of`` and their share.

    A loan is overdue when it still owes money after its approved limit date
    (as in :func:`overdue_loans`); the overdue balance is summed. Loans without
    an application row form the NULL product.
    """
    day = F.lit(as_of)
    balances = loan_balances(decisions, payments)
    products = application_products(applications)
    joined = balances.join(products, balances["loan_id"] == products["app_id"], "left")
    overdue = (F.col("balance") > 0) & (F.col("limit_date") < day)
    return (
        joined.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("granted"),
            F.count_if(overdue).alias("overdue"),
            F.coalesce(F.sum(F.when(overdue, F.col("balance"))), F.lit(0.0)).alias("overdue_balance"),
        )
        .withColumn("overdue_share", F.col("overdue") / F.col("granted"))
    )


def run_product_delinquency_rate(spark: SparkSession, root: str) -> DataFrame:
    return product_delinquency_rate(
        read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS), read_raw(spark, root, APPLICATIONS)
    )


PRODUCT_DELINQUENCY_RATE_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()}, {_PRODUCTS}
SELECT p.product, count(*) AS granted,
       count(*) FILTER (WHERE b.balance > 0 AND b.limit_date < DATE '2021-12-31') AS overdue,
       coalesce(sum(b.balance) FILTER (WHERE b.balance > 0 AND b.limit_date < DATE '2021-12-31'), 0.0)
           AS overdue_balance,
       count(*) FILTER (WHERE b.balance > 0 AND b.limit_date < DATE '2021-12-31') / count(*) AS overdue_share
FROM balances b LEFT JOIN products p ON b.loan_id = p.id
GROUP BY p.product"""


def collections_by_vintage(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """Granted loans per month of first approval: money lent, money collected and the collected share.

    A loan's vintage is the earliest valid approval date among its approving
    decisions (NULL when none is valid); amounts follow :func:`loan_balances`.
    """
    approved = F.col("respuesta")
    firsts = decisions.groupBy(F.col("solicitud_id").alias("v_loan")).agg(
        F.min(F.when(approved, parse_date("fecha_aprobado"))).alias("first_approved")
    )
    balances = loan_balances(decisions, payments)
    joined = balances.join(firsts, balances["loan_id"] == firsts["v_loan"], "left")
    return (
        joined.groupBy(month_text("first_approved").alias("vintage"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("approved").alias("approved"),
            F.sum("paid").alias("collected"),
        )
        .withColumn("collected_share", F.when(F.col("approved") != 0, F.col("collected") / F.col("approved")))
    )


def run_collections_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    return collections_by_vintage(read_raw(spark, root, DECISIONS), read_raw(spark, root, PAYMENTS))


COLLECTIONS_BY_VINTAGE_SQL = f"""
WITH {sql.DISTINCT_PAYMENTS_CTE.strip()}, {_GRANTED.strip()},
firsts AS (
    SELECT solicitud_id, min(CASE WHEN respuesta THEN {sql.strict_date('fecha_aprobado')} END) AS first_approved
    FROM solicitudes_procesadas GROUP BY solicitud_id
)
SELECT strftime(f.first_approved, '%Y-%m') AS vintage, count(*) AS loans, sum(b.approved) AS approved,
       sum(b.paid) AS collected,
       CASE WHEN sum(b.approved) <> 0 THEN sum(b.paid) / sum(b.approved) END AS collected_share
FROM balances b LEFT JOIN firsts f ON b.loan_id = f.solicitud_id
GROUP BY 1"""
