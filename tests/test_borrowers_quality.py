"""Borrower and data-quality reports against their reference SQL or a brute force."""

from __future__ import annotations

import re

import pytest

from lendflow.plans import borrowers, quality
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "borrowers_by_state": (borrowers.run_borrowers_by_state, borrowers.BORROWERS_BY_STATE_SQL),
    "borrowers_by_bank": (borrowers.run_borrowers_by_bank, borrowers.BORROWERS_BY_BANK_SQL),
    "borrowers_by_plaza": (borrowers.run_borrowers_by_plaza, borrowers.BORROWERS_BY_PLAZA_SQL),
    "borrowers_without_bank": (borrowers.run_borrowers_without_bank, borrowers.BORROWERS_WITHOUT_BANK_SQL),
    "email_domain_counts": (borrowers.run_email_domain_counts, borrowers.EMAIL_DOMAIN_COUNTS_SQL),
    "application_borrower_link": (borrowers.run_application_borrower_link, borrowers.APPLICATION_BORROWER_LINK_SQL),
    "loans_per_state": (borrowers.run_loans_per_state, borrowers.LOANS_PER_STATE_SQL),
    "borrower_exposure": (borrowers.run_borrower_exposure, borrowers.BORROWER_EXPOSURE_SQL),
    "column_profile": (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    "duplicate_rows_report": (quality.run_duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "repeated_key_report": (quality.run_repeated_key_report, quality.REPEATED_KEY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, exact = duck_rows(root, borrowers.BORROWERS_BY_STATE_SQL)
    exact = dict(exact)
    got = {r["ESTADO"]: r["borrowers"] for r in borrowers.run_approx_distinct_borrowers_by_state(spark, root).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, state


def _union_find_clusters(root):
    _, rows = duck_rows(root, "SELECT id, clabe, lower(trim(correo, ' ')) FROM destinatarios")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for i, clabe, mail in rows:
        parent.setdefault(i, i)
        for key in (("c", clabe), ("m", mail)):
            if key[1] is None or key[1] == "":
                continue
            if key in first_by:
                union(i, first_by[key])
            else:
                first_by[key] = i
    return {i: find(i) for i in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = _union_find_clusters(root)
    got = {r["id"]: r["cluster_id"] for r in borrowers.run_borrower_identity_clusters(spark, root).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # Account links 5-4 and 3-2, e-mail links 4-3 and 2-1: one chain, plus a lone id.
    rows = [(5, 10, "a"), (4, 10, "b"), (3, 11, "b"), (2, 11, "c"), (1, 12, "c"), (9, 13, None)]
    df = spark.createDataFrame(rows, "id long, clabe long, correo string")
    got = {r["id"]: r["cluster_id"] for r in borrowers.borrower_identity_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 9}


def test_profile_counts_nan_once_and_text_exactly(spark):
    # Made-up table: two NaN amounts, a NULL, and texts differing only in case or spaces.
    df = spark.createDataFrame(
        [(float("nan"), "Ana"), (float("nan"), "ana"), (None, " Ana"), (1.5, None), (1.5, "Ana")],
        "amount double, name string",
    )
    got = {r.column: (r.rows, r.nulls, r.distinct) for r in quality.column_profile({"t": df}).collect()}
    assert got == {"amount": (5, 1, 2), "name": (5, 1, 3)}
    dup = quality.duplicate_rows_report({"t": df.union(df.limit(1))}).first()
    assert (dup.rows, dup.distinct_rows, dup.extra_copies) == (6, 5, 1)


def test_repeated_keys_are_counted_as_numbers(spark, capsys):
    keys = quality.repeated_keys_of("t", spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint"), "id")
    assert [tuple(r) for r in keys.collect()] == [("t", "1", 2)]
    keys.explain()
    assert re.search(r"keys=\[\w+#\d+L\]", capsys.readouterr().out)
