"""Ranked search against scores computed document by document, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from lendflow.llm import lexical_search
from tests.llm.corpora import odd_rows, table, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEM = "item_id bigint, text string, doc_id int, score string"


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def search(documents: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    counts = [(d[0], terms(d[1])) for d in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item_id, text in set(items):
        asked.setdefault(item_id, Counter()).update(terms(text))
    out = []
    for item_id, query in asked.items():
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(
                r * floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t, r in query.items() if c[t]
            )
            scored.append((-score, doc_id is None, doc_id))
        best = sorted(x for x in scored if x[0] < 0)[:top]
        out += [(item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(best)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_single_scores(spark, monkeypatch, small):
    """Also with many tiles, blocks of items, and no list of wanted terms."""
    if small:
        for name, value in {"BLOCK_TERMS": 40, "FILTER_TERMS": 10, "TILE_QUERIES": 2, "TILE_CELLS": 64}.items():
            monkeypatch.setattr(lexical_search, name, value)
    documents = [*odd_rows(), *[(100 + k, " ".join(words(k, 5 + k, 80))) for k in range(60)]]
    documents += [(900 - k, "the same words again") for k in range(50)]  # ties across tasks
    items = [(k, " ".join(words(500 + k, 12, 80))) for k in range(9)]
    items += [(20, "SAME words, words!"), (20, "SAME words, words!"), (20, "again"), (21, None), (22, "..."), (None, "ÉCOLE 漢字"), (23, "naïve absent9")]
    got = lexical_search.rank_documents(table(spark, documents).repartition(5), spark.createDataFrame([(*i, 1, "x") for i in items], ITEM))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted([tuple(r) for r in got.collect()], key=str) == search(documents, items)


def test_products_stay_exact():
    random_ = np.random.default_rng(3)
    weights = random_.integers(0, 2**33, (3, 40))
    weights[1, 5] = 2**40  # a term repeated very often in one query
    impacts = random_.integers(0, lexical_search.IMPACT_LIMIT, (7, 40))
    parts = lexical_search.exact_parts(weights)
    assert all((part.sum(axis=0) * lexical_search.IMPACT_LIMIT < 2**53).all() for _, _, part in parts)
    total = sum((impacts[:, a:b].astype(float) @ part).astype(np.int64) for a, b, part in parts)
    assert (total == impacts @ weights.T).all()


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two three", 1, "x")], ITEM)
    assert lexical_search.rank_documents(table(spark, []), items).count() == 0
    assert lexical_search.rank_documents(table(spark, odd_rows()), items.limit(0)).count() == 0
