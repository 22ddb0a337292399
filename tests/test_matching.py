"""Similar names against reference SQL and against all pairs of made-up word sets."""

from __future__ import annotations

import random

import pytest

from lendflow.operators import similarity
from lendflow.plans import matching
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(matching.run_unlinked_applicant_matches(spark, root), root, matching.UNLINKED_APPLICANT_MATCHES_SQL)


@pytest.mark.parametrize("grouped", [12, 3])
def test_similar_sets_equal_all_pairs(spark, monkeypatch, grouped):
    """Sets of 1 to 20 words with a few very frequent ones; also when most are joined on single words."""
    monkeypatch.setattr(similarity, "GROUPED_WORDS", grouped)
    random_ = random.Random(4)

    def some(n: int) -> list[frozenset]:
        sets = [frozenset(f"w{int(60 * random_.random() ** 2)}" for _ in range(1 + k % 20)) for k in range(n)]
        return sets + [s | {"more"} for s in sets[::3]] + [frozenset(sorted(s)[1:]) for s in sets[::5]]

    left, right = some(150), some(150)
    right += left[:80]
    frames = [spark.createDataFrame([(str(k), sorted(s)) for k, s in enumerate(x)], "name string, words array<string>") for x in (left, right)]
    expected = {
        (str(i), str(j), len(a & b) / len(a | b))
        for i, a in enumerate(left) for j, b in enumerate(right) if a | b and 4 * len(a & b) >= 3 * len(a | b)
    }
    got = similarity.similar_sets(*frames, 0.75)
    assert {tuple(r) for r in got.collect()} == expected
    assert len(expected) > 100
    plan = got._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_titles_order_and_repeats(spark):
    """Names made up for the test."""
    people = spark.createDataFrame([(1, "Ana Cano Ruiz"), (2, "Ruiz Ana Cano"), (3, "Luis Cano")], "id bigint, nombre string")
    applications = [(10, "Dra. Ana Cano Ruiz"), (10, "Dra. Ana Cano Ruiz"), (11, "CANO  Ana Ruiz"), (12, "Ana Cano Ruiz"), (13, None), (14, "Luis")]
    got = matching.unlinked_applicant_matches(spark.createDataFrame(applications, "id bigint, solicitante string"), people).collect()
    assert sorted(map(tuple, got)) == [(10, 1, 0.75), (10, 2, 0.75), (11, 1, 1.0), (11, 2, 1.0)]


def test_common_words_do_not_share_a_key(spark):
    """A surname of everybody takes part in many keys, none of which has more than a few names."""
    sets = [(str(k), ["garcia", f"a{k % 40}", f"b{k % 37}", f"c{k}"]) for k in range(1000)]
    frame = spark.createDataFrame(sets, "name string, words array<string>")
    keys = similarity.join_keys(similarity.order_by_rarity(frame, frame), 0.75).groupBy("key").count()
    assert keys.agg({"count": "max"}).first()[0] < 10
