"""Custom operators against brute-force Python on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.operators import components
from lendflow.operators.components import connected_components, star_links
from lendflow.operators.sequences import gap_days, running_total
from lendflow.sources.parquet import cut_lineage

DAY0 = dt.date(2020, 1, 1)

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 6), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(i, loan, DAY0 + dt.timedelta(days=d), None if a is None else float(a)) for i, (loan, d, a) in enumerate(rows)]
    return spark.createDataFrame(data, "folio long, loan_id int, paid_on date, amount double").repartition(3)


def _brute(rows):
    ordered = sorted(((loan, d, i, a) for i, (loan, d, a) in enumerate(rows)))
    cum, gaps, total, prev = {}, {}, {}, {}
    for loan, d, i, a in ordered:
        total[loan] = total.get(loan, 0.0) + (a or 0.0)
        cum[i] = total[loan]
        gaps[i] = None if loan not in prev else d - prev[loan]
        prev[loan] = d
    return cum, gaps


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_running_total_and_gaps_match_brute_force(spark, rows):
    df = _frame(spark, rows)
    cum, gaps = _brute(rows)
    got = {r.folio: r.cumulative for r in running_total(df, ["loan_id"], "paid_on", "folio", "amount").collect()}
    assert got == cum
    got_gaps = {r.folio: r.gap_days for r in gap_days(df, ["loan_id"], "paid_on", "folio").collect()}
    assert got_gaps == gaps


EDGES = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 8), st.integers(0, 8)), min_size=1, max_size=50)


@settings(max_examples=10, deadline=None)
@given(EDGES)
def test_components_match_union_find(spark, rows):
    df = spark.createDataFrame(rows, "id long, a int, b int")
    got = {r.id: r.component for r in connected_components(
        df.select("id"), [star_links(df, "id", F.col("a")), star_links(df, "id", F.col("b"))]).collect()}
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for attr in (1, 2):
        first = {}
        for row in rows:
            key = row[attr]
            if key in first:
                ra, rb = find(row[0]), find(first[key])
                parent[max(ra, rb)] = min(ra, rb)
            else:
                first[key] = row[0]
    assert got == {i: find(i) for i in parent}


def test_hot_key_join_equals_plain_join(spark):
    from lendflow.operators.joins import join_splitting_hot_keys

    # Key 17 holds most fact rows; key 5 has two rows in the other table; NULL keys never match.
    fact = spark.createDataFrame([(i, 17) for i in range(300)] + [(1000 + i, i % 7) for i in range(40)] + [(2000, None)], "f long, k int")
    other = spark.createDataFrame([(17, "hot"), (5, "a"), (5, "b"), (3, "c"), (None, "null")], "k int, v string")
    for how in ("left", "inner"):
        want = sorted(map(repr, fact.join(other, "k", how).collect()))
        for salts in (1, 4, 16):
            got = sorted(map(repr, join_splitting_hot_keys(fact, other, "k", how, salts=salts).collect()))
            assert got == want, (how, salts)
    unique = other.dropDuplicates(["k"])
    want = sorted(map(repr, fact.join(unique, "k", "left").collect()))
    got = sorted(map(repr, join_splitting_hot_keys(fact, unique, "k", "left", other_has_unique_keys=True).collect()))
    assert got == want


def test_components_of_a_long_descending_chain(spark):
    ids = [0, *range(150, 0, -1)]
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "src bigint, dst bigint")
    got = connected_components(spark.range(152).toDF("id"), [links]).collect()
    assert {r.id: r.component for r in got} == {k: 0 if k < 151 else k for k in range(152)}


def test_components_of_finished_stars_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(df) or cut_lineage(df))
    links = spark.createDataFrame([(1, 2), (3, 1), (5, 4)], "src bigint, dst bigint")
    got = connected_components(spark.range(7).toDF("id"), [links]).collect()
    assert {r.id: r.component for r in got} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    assert len(written) == 1
