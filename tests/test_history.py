"""Borrower versions and records as of a day, against reference SQL and on made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from lendflow.operators.versions import as_of_join, merge_versions
from lendflow.plans import history
from tests.compare import assert_same_rows

CASES = {
    "borrower_history": (history.run_borrower_history, history.BORROWER_HISTORY_SQL),
    "application_borrower_as_of": (history.run_application_borrower_as_of, history.APPLICATION_BORROWER_AS_OF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


def saved(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_versions_have_neither_gaps_nor_overlaps(spark):
    """Returns to old values, unchanged records, NULLs, equal times, and one id with most records."""
    rows = [(1, saved(0), 1, "a", None), (1, saved(1), 2, "a", None), (1, saved(2), 3, "b", None), (1, saved(3), 4, "a", None)]
    rows += [(2, saved(5), 9, "x", 1), (2, saved(5), 8, "y", 1), (2, saved(6), 10, None, 1), (2, saved(7), 11, None, 1)]
    rows += [(3, saved(k // 7), 100 + k, f"v{k // 3 % 5}", None) for k in range(600)]
    records = spark.createDataFrame(rows, "id bigint, at timestamp_ntz, n bigint, city string, bank bigint")
    expected = []
    for key in (1, 2, 3):
        last, versions = object(), []
        for _, at, _, *values in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3]):
            if values != last:
                versions.append((at, values))
            last = values
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(key, k + 1, at, end, *values) for k, ((at, values), end) in enumerate(zip(versions, ends, strict=True))]
    got = merge_versions(records.repartition(6), "id", "at", "n", ["city", "bank"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert merge_versions(records.limit(0), "id", "at", "n", ["city", "bank"]).count() == 0


def test_later_records_change_nothing(spark):
    facts = spark.createDataFrame([(1, saved(k).date()) for k in range(6)] + [(2, saved(1).date())], "id bigint, day date")
    rows = [(1, saved(1, 9), 1, "first"), (1, saved(1, 23), 2, "second"), (1, saved(4), 5, "tie"), (1, saved(4), 4, "loses")]
    later = [(1, saved(5, 1), 6, "late"), (1, saved(30), 7, "much later")]
    schema = "id bigint, at timestamp_ntz, n bigint, city string"

    def cities(records: list[tuple]) -> list[str | None]:
        joined = as_of_join(facts, "day", spark.createDataFrame(records, schema), "id", "at", "n", ["n", "city"])
        assert joined.columns == ["id", "day", "n", "city"]
        return [r.city for r in joined.orderBy("id", "day").collect()]

    assert cities(rows) == [None, "second", "second", "second", "tie", "tie", None]
    assert cities(rows + later) == [None, "second", "second", "second", "tie", "late", None]
