"""Benchmark passages found in documents against a search over every position."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lendflow.llm import decontaminate
from lendflow.llm.selection import drop_documents
from tests.llm.corpora import odd_rows, table, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(decontaminate.UPPER, decontaminate.LOWER)


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def search(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        parts = split(text)
        for k in range(max(1, len(parts) - 12) if parts else 0):
            windows.setdefault(tuple(parts[k : k + 13]), set()).update([] if item is None else [str(item)])
    out = []
    for doc_id, text, *_ in documents:
        parts, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(parts) - size + 1):
                if tuple(parts[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(parts[k : k + size])]
        out.append((doc_id, len(parts), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(parts)))
    return sorted(out, key=str)


def test_hits_equal_a_search_over_all_positions(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 20)
    passages = [words(900 + k, 30) for k in range(6)]
    items = [(k, " ".join(p)) for k, p in enumerate(passages)]
    items += [(6, items[0][1]), (6, items[0][1]), (7, "Short, item"), (8, None), (9, "..."), (None, " ".join(words(7, 14)))]
    documents = [
        *odd_rows(),
        (20, " ".join(words(20, 40) + passages[1][3:20] + words(21, 40))),
        (21, " - ".join(passages[2]).upper()),
        (22, " ".join(passages[0] + passages[0][:14])),
        (23, " ".join(passages[3][:12])),
        (24, "a short item, a SHORT ITEM"),
        (25, " ".join(words(25, 5000) + passages[4])),
        (26, " ".join(words(7, 14))),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").withColumn("words", F.lit(1))
    got = decontaminate.find_contamination(table(spark, documents), benchmark).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got], key=str) == search(documents, items)


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_contamination(table(spark, []), items).count() == 0
    assert not decontaminate.find_contamination(table(spark, [(1, "a b c")]), items).first().contaminated


def test_search_stays_inside_the_engine(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    found = decontaminate.find_contamination(table(spark, [(1, "a b c")]), items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_rejected_documents_are_found_once(spark):
    docs = table(spark, [(k, f"text {k}") for k in range(6)])
    found = spark.sparkContext.accumulator(0)

    def reject(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    keys = docs.filter("doc_id < 2").select("doc_id", F.xxhash64("text").alias("text_key"))
    kept = drop_documents(docs, keys.mapInArrow(reject, keys.schema))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert found.value == 2
