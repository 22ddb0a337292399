"""Hard negatives against scores with every vector, on made-up vectors."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest

from lendflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, anchor int, score string"


def vectors(n: int, size: int, seed: int = 1) -> list[tuple]:
    random_ = np.random.default_rng(seed)
    centres = random_.normal(size=(4, size))
    labels = random_.integers(0, 4, n)
    values = (centres[labels] + random_.normal(size=(n, size))).astype(np.float32)
    return [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(values, labels, strict=True))]


def mine(rows: list[tuple]) -> list[tuple]:
    whole = []
    for vec_id, vector, label in {(r[0], None if r[1] is None else tuple(r[1]), r[2]) for r in rows}:
        if None not in (vec_id, vector, label) and all(x is not None and isfinite(x) for x in vector):
            whole.append((vec_id, [floor(256 * float(np.float32(x))) for x in vector], label))
    out = []
    for anchor, a, label in whole:
        if anchor % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), k, other) for k, v, other in whole if k != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            out += [(anchor, positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fitting[:10])]
    return sorted(out)


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_all_scores(spark, monkeypatch, small):
    """Also with tiny blocks and with anchors in several parts."""
    if small:
        for name, value in {"BLOCK_ROWS": 8, "ANCHORS_AT_ONCE": 4, "SCORED_AT_ONCE": 64}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors(1500, 6)
    rows += [(2000 + k, rows[100][1], k % 4) for k in range(30)]  # ties
    rows += [*rows[100:110], (None, rows[0][1], 1), (3000, None, 1), (3001, rows[0][1], None), (3100, [1.0, None, 2.0], 1)]
    rows += [(3200, [float("nan")] * 6, 1), (3300, [float("inf")] * 6, 1), (3400, [0.5, 2.0], 1), (3500, [], 2)]
    got = hard_negatives.mine_negatives(table(spark, rows).repartition(3)).collect()
    expected = mine(rows)
    assert len(expected) > 500
    assert sorted(map(tuple, got)) == expected


def test_large_components_are_exact(spark):
    rows = [(k, [x * 1000 for x in v], label) for k, v, label in vectors(300, 5, seed=2)]
    assert sorted(map(tuple, hard_negatives.mine_negatives(table(spark, rows)).collect())) == mine(rows)


def test_without_usable_rows(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0], 1)]):
        assert hard_negatives.mine_negatives(table(spark, rows)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    bits, size = 3, 3
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), axis=-1).reshape(-1, size)
    places = hard_negatives.curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_all_scores():
    random_ = np.random.default_rng(4)
    x, anchors = random_.integers(-300, 300, (50, 7)), random_.integers(-300, 300, (9, 7))
    least, most = hard_negatives.bounds(anchors, x.min(axis=0)[None], x.max(axis=0)[None])
    scores = anchors @ x.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, 0]).all()
