"""Payment reports against their reference SQL, plus property checks for estimates."""

from __future__ import annotations

import pytest

from lendflow.plans import payments
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "loan_payment_totals": (payments.run_loan_payment_totals, payments.LOAN_PAYMENT_TOTALS_SQL),
    "cumulative_payments_per_loan": (payments.run_cumulative_payments_per_loan, payments.CUMULATIVE_PAYMENTS_PER_LOAN_SQL),
    "payment_gaps": (payments.run_payment_gaps, payments.PAYMENT_GAPS_SQL),
    "heavy_hitter_loans": (payments.run_heavy_hitter_loans, payments.HEAVY_HITTER_LOANS_EXACT_SQL),
    "top_loans_by_payment_count": (payments.run_top_loans_by_payment_count, payments.TOP_LOANS_BY_PAYMENT_COUNT_SQL),
    "orphan_payments": (payments.run_orphan_payments, payments.ORPHAN_PAYMENTS_SQL),
    "payments_by_channel_month": (payments.run_payments_by_channel_month, payments.PAYMENTS_BY_CHANNEL_MONTH_SQL),
    "monthly_payments_by_product": (payments.run_monthly_payments_by_product, payments.MONTHLY_PAYMENTS_BY_PRODUCT_SQL),
    "validate_payments": (payments.run_validate_payments, payments.VALIDATE_PAYMENTS_SQL),
    "payment_channel_mix_by_product": (payments.run_payment_channel_mix_by_product, payments.PAYMENT_CHANNEL_MIX_BY_PRODUCT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


def _rank_ok(values, v, q, e):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return v in values and below <= q + e and at_or_below >= q - e


def test_payment_amount_quantiles_within_tolerance(spark, sf001):
    row = payments.run_payment_amount_quantiles(spark, sf001).collect()
    assert len(row) == 1
    _, amounts = duck_rows(sf001, "SELECT any_value(cantidad) FROM pagos GROUP BY folio")
    values = sorted(a[0] for a in amounts if a[0] is not None)
    assert row[0]["n"] == len(values)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(values, row[0][name], q, 0.005), name


def test_running_total_brute_force(spark):
    # A hot key spread over several days, NULL amounts and same-day ties.
    rows = [(1, 1, "2020-01-01", 10.0), (2, 1, "2020-01-01", None), (3, 1, "2020-01-02", 5.0),
            (4, 2, "2020-01-01", None), (5, 2, "2020-01-03", 1.5), (6, 1, "2019-12-31", 2.0)]
    df = spark.createDataFrame(rows, "folio long, loan_id int, d string, amount double").selectExpr(
        "folio", "loan_id", "CAST(d AS DATE) AS paid_on", "amount")
    from lendflow.operators.sequences import gap_days, running_total
    got = {r.folio: r.cumulative for r in running_total(df, ["loan_id"], "paid_on", "folio", "amount").collect()}
    assert got == {6: 2.0, 1: 12.0, 2: 12.0, 3: 17.0, 4: 0.0, 5: 1.5}
    gaps = {r.folio: r.gap_days for r in gap_days(df, ["loan_id"], "paid_on", "folio").collect()}
    assert gaps == {6: None, 1: 1, 2: 0, 3: 1, 4: None, 5: 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_accounts_for_every_row(spark, data_dir, folder, scratch):
    from lendflow.plans import loans

    root = f"{data_dir}/{folder}"
    quarantine = payments.run_validate_payments(spark, root, scratch).count()
    passed = spark.read.parquet(f"{scratch}/curated/prestamos_pagos_validados")
    assert passed.count() + quarantine == spark.read.parquet(f"{root}/pagos.parquet").count()
    assert passed.filter("SOLICITUD_ID IS NULL OR FECHA_PAGO IS NULL OR CANTIDAD IS NULL").count() == 0

    quarantine = loans.run_validate_applications(spark, root, scratch).count()
    valid = spark.read.parquet(f"{scratch}/curated/prestamos_solicitudes_validas")
    assert valid.count() + quarantine == spark.read.parquet(f"{root}/solicitudes.parquet").count()
    assert valid.columns == spark.read.parquet(f"{root}/solicitudes.parquet").columns


def test_anomaly_scores_brute_force(spark):
    import datetime as dt
    import statistics

    from lendflow.sources.tables import RAW_SCHEMAS

    # Made-up feed: loan 17 takes 100 payments (a hot key), loans 1000-1149 one or two each,
    # one unreadable reference and one redelivered copy.
    t = dt.datetime(2020, 1, 2, 9)
    rows = [(i, "2020-01-01", 100.0 + (i % 7) * 10, "[17]", "cajero", t) for i in range(100)]
    rows += [(1000 + i, "2020-01-01", 50.0 + i, f"[{1000 + i}]", "web", t) for i in range(150)]
    rows += [(2000, "2020-01-01", 500.0, "[1000]", "web", t), (2001, "2020-01-01", 5.0, "[]", "web", t)]
    rows += [rows[0]]
    pagos = spark.createDataFrame(rows, RAW_SCHEMAS["pagos"])
    apps = spark.createDataFrame([(17, 10000), (1000, 2000)], "id long, monto long")
    got = {r.folio: r for r in payments.payment_anomaly_scores(pagos, apps).collect()}

    distinct = {r[0]: r for r in rows}
    assert sorted(got) == sorted(distinct)
    by_loan, by_channel = {}, {}
    for folio, _, amount, ref, canal, _ in distinct.values():
        loan = ref.strip("[]")
        if loan:
            by_loan.setdefault(int(loan), []).append(amount)
        by_channel.setdefault(canal, []).append(amount)

    def z(values, x):
        if len(values) < 2 or statistics.stdev(values) == 0:
            return None
        return (x - statistics.mean(values)) / statistics.stdev(values)

    for folio, (_, _, amount, ref, canal, _) in distinct.items():
        loan = int(ref.strip("[]")) if ref.strip("[]") else None
        expect_loan = z(by_loan[loan], amount) if loan is not None else None
        r = got[folio]
        assert (r.loan_z is None) == (expect_loan is None), folio
        if expect_loan is not None:
            assert abs(r.loan_z - expect_loan) < 1e-9
        assert abs(r.channel_z - z(by_channel[canal], amount)) < 1e-9
    assert abs(got[0].share_of_request - 100.0 / 10000) < 1e-12
    assert got[1001].share_of_request is None
