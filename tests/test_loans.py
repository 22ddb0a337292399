"""Loan, decision and application reports against their reference SQL."""

from __future__ import annotations

import math

import pytest

from lendflow.plans import loans
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "loan_balances": (loans.run_loan_balances, loans.LOAN_BALANCES_SQL),
    "overdue_loans": (loans.run_overdue_loans, loans.OVERDUE_LOANS_SQL),
    "approval_rate_by_product": (loans.run_approval_rate_by_product, loans.APPROVAL_RATE_BY_PRODUCT_SQL),
    "approval_rate_by_month": (loans.run_approval_rate_by_month, loans.APPROVAL_RATE_BY_MONTH_SQL),
    "decision_latency_by_product": (loans.run_decision_latency_by_product, loans.DECISION_LATENCY_BY_PRODUCT_SQL),
    "requested_vs_approved_by_product": (loans.run_requested_vs_approved_by_product, loans.REQUESTED_VS_APPROVED_BY_PRODUCT_SQL),
    "monthly_disbursements": (loans.run_monthly_disbursements, loans.MONTHLY_DISBURSEMENTS_SQL),
    "approved_amount_pivot": (loans.run_approved_amount_pivot, loans.APPROVED_AMOUNT_PIVOT_SQL),
    "product_year_rate_rollup": (loans.run_product_year_rate_rollup, loans.PRODUCT_YEAR_RATE_ROLLUP_SQL),
    "rate_rank_within_product": (loans.run_rate_rank_within_product, loans.RATE_RANK_WITHIN_PRODUCT_SQL),
    "top_applicants_by_requested": (loans.run_top_applicants_by_requested, loans.TOP_APPLICANTS_BY_REQUESTED_SQL),
    "undecided_applications": (loans.run_undecided_applications, loans.UNDECIDED_APPLICATIONS_SQL),
    "orphan_decisions": (loans.run_orphan_decisions, loans.ORPHAN_DECISIONS_SQL),
    "validate_applications": (loans.run_validate_applications, loans.VALIDATE_APPLICATIONS_SQL),
    "product_delinquency_rate": (loans.run_product_delinquency_rate, loans.PRODUCT_DELINQUENCY_RATE_SQL),
    "collections_by_vintage": (loans.run_collections_by_vintage, loans.COLLECTIONS_BY_VINTAGE_SQL),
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


def _groups(root, query):
    out = {}
    for key, value in duck_rows(root, query)[1]:
        out.setdefault(key, []).append(value)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_quantiles_by_product(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    from lendflow.plans import sql
    groups = _groups(root, f"SELECT {sql.product_key('producto')}, taza FROM solicitudes WHERE taza IS NOT NULL")
    got = loans.run_rate_quantiles_by_product(spark, root).collect()
    assert {r["product"] for r in got} == set(groups)
    for r in got:
        values = groups[r["product"]]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, r[name], q, 0.01), (r, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decision_latency_quantiles(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    from lendflow.plans import sql
    groups = _groups(root, f"SELECT PRODUCTO, CAST(FECHA_APROBADO - FECHA_SOLICITUD AS INTEGER) FROM ({sql.APPLICATIONS_EXPANDED_EXPR}) "
                           "WHERE FECHA_APROBADO IS NOT NULL AND FECHA_SOLICITUD IS NOT NULL")
    got = loans.run_decision_latency_quantiles(spark, root).collect()
    assert {r["PRODUCTO"] for r in got} == set(groups)
    for r in got:
        values = groups[r["PRODUCTO"]]
        assert r["n"] == len(values)
        for q, name in [(0.5, "p50_days"), (0.9, "p90_days")]:
            assert _rank_ok(values, r[name], q, 0.01), (r, name)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_stratified_sample_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    from lendflow.plans import sql
    strata = _groups(root, f"SELECT product, id FROM (SELECT id, min({sql.product_key('producto')}) AS product FROM solicitudes GROUP BY id)")
    got = loans.run_stratified_application_sample(spark, root).collect()
    assert len({r["id"] for r in got}) == len(got)
    product_of = {i: p for p, ids in strata.items() for i in ids}
    per = {}
    for r in got:
        assert product_of[r["id"]] == r["product"]
        per[r["product"]] = per.get(r["product"], 0) + 1
    for product, ids in strata.items():
        n = len(ids)
        assert abs(per.get(product, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, product
    again = loans.run_stratified_application_sample(spark, root).collect()
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in got)
