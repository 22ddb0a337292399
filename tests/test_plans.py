"""Physical-plan checks: what each job asks of the cluster, not just what it returns."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lendflow.plans import borrowers, curate, enrich, loans, payments, steps


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


@pytest.mark.parametrize("table", sorted(curate.CLEANERS))
def test_cleaning_is_one_projection_without_shuffle(spark, sf001, table):
    text = plan_text(enrich.curated(spark, sf001, table))
    assert "Exchange" not in text
    assert "Python" not in text


def test_payments_typed_has_no_shuffle(spark, sf001):
    text = plan_text(enrich.payments_typed(enrich.curated(spark, sf001, "pagos")))
    assert "Exchange" not in text


def test_rate_range_reads_two_columns(spark, sf001):
    text = plan_text(enrich.product_rate_range(enrich.curated(spark, sf001, "solicitudes")))
    assert read_schemas(text) == ["struct<producto:string,taza:double>"]
    assert "HashAggregate" in text and "Python" not in text


def test_payment_totals_prune_columns(spark, sf001):
    text = plan_text(payments.run_loan_payment_totals(spark, sf001))
    assert read_schemas(text) == ["struct<folio:bigint,fecha:string,cantidad:double,prestamo:string>"]


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(steps.filter_equals(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(respuesta,true\)", text)


def test_lookups_are_broadcast(spark, sf001):
    text = plan_text(enrich.borrowers_expanded_from(spark, sf001), "simple")
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_rate_rank_never_windows_the_applications(spark, sf001):
    text = plan_text(loans.run_rate_rank_within_product(spark, sf001))
    assert "BroadcastHashJoin" in text


QUERIES = {
    "borrowers_expanded": enrich.run_borrowers_expanded,
    "applications_expanded": enrich.run_applications_expanded,
    "cumulative_payments_per_loan": payments.run_cumulative_payments_per_loan,
    "payment_gaps": payments.run_payment_gaps,
    "monthly_payments_by_product": payments.run_monthly_payments_by_product,
    "loan_balances": loans.run_loan_balances,
    "loans_per_state": borrowers.run_loans_per_state,
    "approx_distinct_borrowers_by_state": borrowers.run_approx_distinct_borrowers_by_state,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(QUERIES[name](spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_running_totals_window_per_loan_day(spark, sf001):
    text = plan_text(payments.run_cumulative_payments_per_loan(spark, sf001), "simple")
    partitions = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", text)
    # Rows are ordered within (loan, day); only the per-day table is ordered per loan.
    assert len(partitions) == 2, text
    assert any("loan_id" in p and "paid_on" in p for p in partitions)
