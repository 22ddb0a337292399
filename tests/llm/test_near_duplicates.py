"""Near-duplicate groups against all pairs, on made-up texts with chains, copies and hot groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lendflow.llm import near_duplicates
from tests.llm.corpora import odd_rows, table, words


def shingles(text: str | None) -> frozenset:
    parts = (text or "").encode().lower().split()
    return frozenset(tuple(parts[k : k + 5]) for k in range(max(len(parts) - 4, min(len(parts), 1))))


def edited(text: list[str], edits: int, seed: int) -> list[str]:
    out, random_ = list(text), random.Random(seed)
    for _ in range(edits):
        out[random_.randrange(len(out))] = f"edit{random_.randrange(10**6)}"
    return out


def rows() -> list[tuple]:
    base, long_base = words(1, 150), words(2, 900)
    out = [(100 + k, " ".join(edited(base, 1 + k % 4, k))) for k in range(120)]
    out += [(300 + k, " ".join(edited(long_base, k, 7))) for k in range(0, 40, 4)]  # a chain of growing edits
    out += [(400 + k, " ".join(base).upper() if k % 2 else "  ".join(base)) for k in range(20)]
    out += [(500 + k, " ".join(words(50 + k, 60))) for k in range(40)]
    return out + [r for r in odd_rows() if r[0] is not None]


def groups_of(sets: list[frozenset]) -> list[int]:
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 85 * (len(a) + len(sets[j]) - shared) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def number_of_groups(rows: list[tuple]) -> int:
    """Groups of texts with words; different texts may share an id."""
    return len(set(groups_of([s for r in rows if (s := shingles(r[1]))])))


def expected(rows: list[tuple]) -> set[tuple]:
    sets = [shingles(r[1]) for r in rows]
    label = groups_of(sets)
    first = {x: min(r[0] for r, y in zip(rows, label, strict=True) if y == x) for x in set(label)}
    return {(r[0], len(s), first[x], r[0] == first[x]) for r, s, x in zip(rows, sets, label, strict=True)}


@pytest.mark.parametrize("group_nodes", [1024, 16])
def test_groups_equal_all_pairs(spark, monkeypatch, group_nodes):
    """Also when buckets and zones are split over many tasks."""
    monkeypatch.setattr(near_duplicates, "ZONE_NODES", group_nodes)
    monkeypatch.setattr(near_duplicates, "BUCKET_NODES", 4 * group_nodes)
    documents = rows()
    got = near_duplicates.near_duplicates(table(spark, documents).repartition(4)).drop("text_key", "group_key").collect()
    assert len(got) == len(documents)
    assert {tuple(r) for r in got} == expected(documents)


def test_one_row_of_each_group_stays(spark):
    documents = [*rows(), (None, " ".join(words(1, 150))), (900, "only here"), (900, "only here")]
    kept = near_duplicates.keep_one_per_group(table(spark, documents))
    assert kept.columns == table(spark, []).columns
    groups = number_of_groups(documents)
    texts = [r for r in kept.collect() if shingles(r.text)]
    assert len(texts) == groups
    assert len([r for r in kept.collect() if not shingles(r.text)]) == 3


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_sketches_estimate_high_similarity():
    random_ = np.random.default_rng(1)
    a = np.unique(random_.integers(0, 2**63, 1000, np.uint64))
    sketches = near_duplicates.sample([a, np.unique(np.append(a[50:], a[:50] + np.uint64(1))), random_.integers(0, 2**63, 1000, np.uint64)])[1]
    bits = [int(np.bitwise_count(sketches[0] ^ sketches[k]).sum()) for k in (1, 2)]
    assert bits[0] < 40 < near_duplicates.most_differing_bits(85) < 80 < bits[1]


def test_parts_of_a_crowded_bucket_meet(spark, monkeypatch):
    """All nodes share one band key and are far apart, but for planted pairs that lie in different parts."""
    monkeypatch.setattr(near_duplicates, "BUCKET_NODES", 8)
    random_ = np.random.default_rng(2)
    sketches = random_.integers(-(2**63), 2**63, (200, near_duplicates.SKETCH_WORDS))
    sketches[100:120] = sketches[:20] ^ 1
    nodes = spark.createDataFrame([(k, [7], s.tolist()) for k, s in enumerate(sketches)], "node bigint, bands array<bigint>, sketch array<bigint>")
    links = near_duplicates.likely_links(nodes, near_duplicates.most_differing_bits(85)).collect()
    assert {tuple(sorted(r)) for r in links} == {(k, 100 + k) for k in range(20)}
