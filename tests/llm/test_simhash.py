"""SimHash groups against bit-by-bit fingerprints and all pairs, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendflow.llm import simhash
from tests.llm.corpora import odd_rows, table, words


def fingerprint(text: str | None) -> int:
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[k : k + 4]) for k in range(max(len(parts) - 3, min(len(parts), 1)))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict[int, int]) -> dict[int, int]:
    """The smallest key that each key reaches over values within four bits."""
    label = {k: k for k in values}
    for a, x in values.items():
        for b, y in values.items():
            if label[a] != label[b] and (x ^ y).bit_count() <= 4:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def rows() -> list[tuple]:
    base = words(1, 400)
    out = [(200 + k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(0, 60, 2)]
    out += [(300 + k, " ".join(base).upper()) for k in range(20)] + [(7, " ".join(base))]
    return out + [(400 + k, " ".join(words(50 + k, 3 + 9 * k))) for k in range(40)]


def test_groups_equal_all_pairs(spark):
    documents = rows() + [r for r in odd_rows() if r[0] not in (None, 4)]
    prints = {r[0]: fingerprint(r[1]) for r in documents}
    got = simhash.simhash_groups(table(spark, documents).repartition(4)).collect()
    expected = groups(prints)
    assert len(set(expected.values())) < len(documents) - 20
    assert sorted(map(tuple, got)) == sorted((k, f"{prints[k]:016x}", expected[k]) for k, *_ in documents)


def test_odd_rows_keep_their_place(spark):
    got = simhash.simhash_groups(table(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows())
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {1}
    assert all(r.component_id is None for r in got if r.doc_id is None and r.fingerprint != "0" * 16)
    assert simhash.simhash_groups(table(spark, [])).count() == 0


def test_hash_is_that_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two three four")).alias("h")).first()
    assert xxh64_intdigest(b"one two three four", simhash.HASH_SEED) == row.h % 2**64


@pytest.mark.parametrize(("tree", "shard"), [(8192, 65_536), (16, 64)])
def test_links_join_all_within_the_radius(spark, monkeypatch, tree, shard):
    """A dense family in a crowded segment, chains, and values far apart."""
    monkeypatch.setattr(simhash, "TREE_NODES", tree)
    monkeypatch.setattr(simhash, "SHARD_NODES", shard)
    random_ = np.random.default_rng(5)

    def flip(value: int, bits: int) -> int:
        for b in random_.choice(64, bits, replace=False):
            value ^= 1 << int(b)
        return value

    family = [flip(0xFFFF0000FFFF0000, int(random_.integers(0, 6))) for _ in range(150)]
    chain = [12345]
    for _ in range(60):
        chain.append(flip(chain[-1], 4))
    values = sorted({*family, *chain, *map(int, random_.integers(0, 2**63, 150))})
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    nodes = spark.createDataFrame([(v,) for v in signed.values()], "node bigint")
    links = simhash.links_within_radius(nodes, len(values)).collect()
    label = {v: v for v in signed.values()}
    for r in links:
        low, high = sorted((label[r.src], label[r.dst]))
        label = {k: low if v == high else v for k, v in label.items()}
    assert label == groups({s: v for v, s in sorted(signed.items(), key=lambda x: x[1])})


def test_more_segments_for_more_fingerprints():
    assert len(simhash.segment_masks(10_000)) == 5
    for count in (10**6, 10**8, 10**10):
        masks = simhash.segment_masks(count)
        for bits in ([0, 13, 26, 39], [0, 1, 2, 63], [10, 30, 40, 63]):
            assert any(not any(m >> b & 1 for b in bits) for m in masks)
