"""Debts at application and reversed payments, against reference SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendflow.operators import windows
from lendflow.operators.sequences import last_open_before
from lendflow.plans import debts, payments
from lendflow.sources.tables import RAW_SCHEMAS
from tests.compare import assert_same_rows

CASES = {
    "debt_at_application": (debts.run_debt_at_application, debts.DEBT_AT_APPLICATION_SQL),
    "reversed_payments": (payments.run_reversed_payments, payments.REVERSED_PAYMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


def slips(spark, *rows):
    """Made-up payments: loan, amount, date."""
    full = [(k, day, amount, f"[{loan}]", "cajero", dt.datetime(2021, 1, 1)) for k, (loan, amount, day) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMAS["pagos"])


def test_reversals_take_back_the_latest_open_payment(spark):
    day = "2021-01-01"
    rows = [(1, 100.0, day), (1, 100.0, day), (1, -100.0, day), (1, -100.0, day), (1, -100.0, day), (2, 100.0, day), (1, 7.0, day)]
    rows += [(3, -5.0, "2021-01-02"), (3, 5.0, "2021-01-03"), (3, None, day), (3, -5.0, None)]
    table = slips(spark, *rows)
    got = payments.reversed_payments(table.unionByName(table)).collect()
    assert {r.folio: r.reversed_folio for r in got} == {2: 1, 3: 0, 4: None, 7: None}
    assert len(got) == 4
    assert payments.reversed_payments(table.limit(0)).count() == 0


def test_closing_rows_equal_a_stack(spark):
    """One key with most rows over few days, with runs of closing rows that find nothing open."""
    draw = random.Random(5)
    rows = [(draw.choice([0, 0, 0, 1]), dt.date(2021, 1, draw.randint(1, 4)), n, draw.random() < 0.5) for n in range(800)]
    expected, stacks = {}, {0: [], 1: []}
    for key, _, n, closes in sorted(rows):
        if closes:
            expected[n] = stacks[key].pop() if stacks[key] else None
        else:
            stacks[key].append(n)
    table = spark.createDataFrame(rows, "key int, day date, n int, closes boolean")
    got = last_open_before(table, ["key"], "day", "n", "closes").collect()
    assert {r.n: r.opened_by for r in got} == expected
    assert None in expected.values() and len(got) == len(expected)


def test_later_events_and_own_loan_change_nothing(spark):
    """Loans 1 to 3 belong to one person; application 4 has no applicant, 5 another one."""
    names = {1: "Ana Ruiz", 2: "Lic. ANA RUIZ", 3: " ana ruiz", 4: " ", 5: "Eva Sol"}
    applications = spark.createDataFrame(
        [(k, None if k == 2 else f"2021-0{k}-01", name) for k, name in names.items()], "id bigint, fecha string, solicitante string"
    )
    loans = [(1, 100.0, "2021-01-01"), (2, 50.0, "2021-02-15"), (3, 9.0, "2021-03-02"), (5, 1.0, "2021-01-01")]
    decisions = spark.createDataFrame([(d, d, None, a, a, k, True) for k, a, d in loans], RAW_SCHEMAS["solicitudes_procesadas"])
    paid = [(1, 30.0, "2020-12-31"), (1, 69.99, "2021-03-01"), (2, 50.0, "2021-03-02")]

    def owed(rows):
        got = debts.debt_at_application(applications, decisions, slips(spark, *rows)).collect()
        return {r.solicitud_id: (r.open_loans, r.owed) for r in got}

    assert owed(paid) == {1: (0, 0.0), 3: (2, 50.01), 4: (None, None), 5: (0, 0.0)}
    assert owed([*paid, (1, 0.01, "2021-03-01")]) == {1: (0, 0.0), 3: (1, 50.0), 4: (None, None), 5: (0, 0.0)}


def test_tasks_get_a_bounded_part_of_the_changes(spark, monkeypatch):
    """Sixty loans in parts of about four rows take more tasks than the eight that the session is set to."""
    monkeypatch.setattr(windows, "PART_ROWS", 4)
    decisions = spark.createDataFrame([("2021-01-01", "2021-01-01", None, 5.0, 5.0, k, True) for k in range(60)], RAW_SCHEMAS["solicitudes_procesadas"])
    changes = debts.daily_debt_changes(decisions, slips(spark, (1, 5.0, "2021-01-02")))
    assert changes.select(F.spark_partition_id()).distinct().count() > 8
    assert changes.count() == 61


def test_changes_after_the_last_application_are_left_out(spark):
    """Ana applies on days 1 and 5, Eva on day 2 only; nobody has filed Leo's or the nameless application on a known day."""
    day = lambda d: d and dt.date(2021, 1, d)
    filed = [(1, day(1), "ana"), (2, day(5), "ana"), (3, day(2), "eva"), (4, None, "leo"), (5, day(9), None), (None, day(7), "ana")]
    changes = [(loan, day(d), 1, Decimal(d)) for loan in (1, 2, 3, 4, 5) for d in (2, 5, 6, 8)]
    got = debts.changes_until_last_filing(
        spark.createDataFrame(filed, "loan_id bigint, filed_on date, person string"),
        spark.createDataFrame(changes, "loan_id bigint, day date, loans bigint, owed decimal(26,6)"),
    )
    assert sorted((r.person, r.day.day) for r in got.collect()) == [("ana", d) for d in (2, 2, 5, 5, 6, 6)] + [("eva", 2)]


def test_odd_applications_keep_their_debts(spark):
    """Repeated and missing ids, an applicant who never filed on a valid date, and empty tables."""
    rows = [(1, "2021-01-01", "Ana"), (1, "2021-01-09", "Zoe"), (None, "2021-02-01", "Ana"), (3, "2021-03-01", "ana"), (3, "2021-03-01", "ana")]
    rows += [(4, "2021-02-30", "Leo"), (5, None, "Leo"), (6, "2021-03-01", None)]
    applications = spark.createDataFrame(rows, "id bigint, fecha string, solicitante string")
    decisions = spark.createDataFrame([("2021-01-05", "2021-01-05", None, 9.0, 9.0, k, True) for k in (1, 3, 4, 5, 6, None)], RAW_SCHEMAS["solicitudes_procesadas"])
    payments_made = slips(spark, (1, 2.0, "2021-02-15"), (1, 7.0, "2021-03-02"), (3, None, "2021-01-06"))

    def owed(*tables):
        return sorted((r.solicitud_id or 0, r.open_loans, r.owed) for r in debts.debt_at_application(*tables).collect())

    assert owed(applications, decisions, payments_made) == [(0, 2, 18.0), (1, 0, 0.0), (3, 1, 7.0), (6, None, None)]
    assert owed(applications, decisions.limit(0), payments_made) == [(0, 0, 0.0), (1, 0, 0.0), (3, 0, 0.0), (6, None, None)]
    assert owed(applications.limit(0), decisions, payments_made) == []
