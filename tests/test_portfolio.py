"""Month-end balances, the loan book and repayment times against reference SQL and made-up loans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendflow.operators import windows
from lendflow.plans import loans, portfolio
from lendflow.sources.tables import RAW_SCHEMAS
from tests.compare import assert_same_rows

CASES = {
    "portfolio_aging_monthly": (portfolio.run_portfolio_aging_monthly, portfolio.PORTFOLIO_AGING_MONTHLY_SQL),
    "overdue_migration_monthly": (portfolio.run_overdue_migration_monthly, portfolio.OVERDUE_MIGRATION_MONTHLY_SQL),
    "loan_book": (portfolio.run_loan_book, portfolio.LOAN_BOOK_SQL),
    "time_to_full_repayment": (portfolio.run_time_to_full_repayment, portfolio.TIME_TO_FULL_REPAYMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


def decisions(spark, *rows):
    """Made-up decisions: loan, approved amount, approval date, limit date."""
    full = [(day, day, limit, amount, amount, loan, amount is not None) for loan, amount, day, limit in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["solicitudes_procesadas"])


def payments(spark, *rows):
    """Made-up payments: loan, amount, date."""
    full = [(k, day, amount, f"[{loan}]", "cajero", dt.datetime(2021, 1, 1)) for k, (loan, amount, day) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMAS["pagos"])


def test_balances_are_filled_between_payments(spark):
    granted = decisions(spark, (1, 100.0, "2021-01-15", "2021-02-28"), (2, 50.0, "2021-03-31", None), (3, 9.0, None, "2021-01-01"))
    paid = payments(spark, (1, 30.0, "2021-01-31"), (1, 70.0, "2021-05-01"), (2, 10.0, "2020-12-01"), (1, -5.0, "2021-06-30"), (1, 1.0, "x"))
    got = portfolio.month_end_balances(granted, paid, dt.date(2021, 6, 30)).orderBy("loan_id", "month_end").collect()
    assert [(r.month_end.month, r.loan_id, r.owed, r.bucket) for r in got] == [
        (1, 1, 70.0, "current"), (2, 1, 70.0, "current"), (3, 1, 70.0, "31-60"), (4, 1, 70.0, "61-90"), (6, 1, 5.0, "91+"),
        (3, 2, 40.0, "current"), (4, 2, 40.0, "current"), (5, 2, 40.0, "current"), (6, 2, 40.0, "current"),
    ]
    before = portfolio.month_end_balances(granted, paid, dt.date(2021, 6, 29))
    assert before.agg({"month_end": "max"}).first()[0] == dt.date(2021, 5, 31)


def test_loans_move_between_states(spark):
    """One loan is paid off and reopened by a reversal; one is never paid."""
    granted = decisions(spark, (1, 100.0, "2021-01-15", "2021-02-28"), (2, 50.0, "2021-02-01", None), (3, 5.0, "2021-06-01", None))
    paid = payments(spark, (1, 100.0, "2021-02-10"), (1, -5.0, "2021-04-30"), (2, 50.0, "2020-12-01"), (2, -50.0, "2020-12-02"))
    got = portfolio.overdue_migration_monthly(granted, paid, dt.date(2021, 5, 30)).collect()
    assert sorted((r.month_end.month, r.from_state, r.to_state, r.loans, r.share) for r in got) == [
        (1, "new", "current", 1, 1.0),
        (2, "current", "paid", 1, 1.0), (2, "new", "current", 1, 1.0),
        (3, "current", "current", 1, 1.0), (3, "paid", "paid", 1, 1.0),
        (4, "current", "current", 1, 1.0), (4, "paid", "61-90", 1, 1.0),
    ]


def test_last_month_agrees_with_balances(spark, sf001):
    """Payments after the last month end are removed, as balances count them."""
    raw = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("solicitudes_procesadas", "pagos")}
    day = dt.date(2021, 12, 31)
    until = raw["pagos"].filter("fecha RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND try_to_date(fecha) <= DATE '2021-12-31'")
    month = portfolio.month_end_balances(raw["solicitudes_procesadas"], until, day).filter("month_end = DATE '2021-12-31'")
    starts = loans.granted_loans(raw["solicitudes_procesadas"]).filter("start_date <= DATE '2021-12-31'").select("loan_id")
    balances = loans.loan_balances(raw["solicitudes_procesadas"], until).filter("round(balance, 2) > 0").join(starts, "loan_id")
    assert {(r.loan_id, round(r.owed, 2)) for r in month.collect()} == {(r.loan_id, round(r.balance, 2)) for r in balances.collect()}


def test_unpaid_loans_leave_the_risk_set(spark):
    """Two of four loans repaid, one unpaid and still young, one repaid and then reversed."""
    granted = decisions(spark, *[(k, 10.0, day, None) for k, day in enumerate(["2021-01-01", "2021-01-01", "2021-01-01", "2021-01-28"])])
    paid = payments(spark, (0, 10.0, "2021-01-03"), (1, 4.0, "2021-01-05"), (1, 6.0, "2021-01-11"), (1, -6.0, "2021-01-12"), (2, 9.99, "2021-01-02"))
    applications = spark.createDataFrame([(k, "auto") for k in range(4)], "id bigint, producto string")
    got = portfolio.time_to_full_repayment(applications, granted, paid, dt.date(2021, 1, 31)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.repaid) for r in got] == [(2, 4, 1), (10, 2, 1)]
    assert [r.unpaid_share for r in got] == pytest.approx([0.75, 0.375])


def test_tasks_get_a_bounded_part_of_the_loans(spark, monkeypatch):
    """Sixty loans in parts of about four rows take more tasks than the eight that the session is set to."""
    monkeypatch.setattr(windows, "PART_ROWS", 4)
    made = decisions(spark, *[(k, 5.0, "2021-10-05", None) for k in range(60)])
    ends = portfolio.month_end_balances(made, payments(spark, (1, 5.0, "2021-11-02")))
    assert ends.select(F.spark_partition_id()).distinct().count() > 8
    assert ends.count() == 59 * 3 + 1
