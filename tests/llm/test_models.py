"""Models learnt from text: held-out accuracy and exact counts on made-up corpora."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import product
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendflow.llm import language, perplexity, toxicity
from lendflow.llm.byte_model import count_grams
from tests.llm.corpora import odd_rows, table, words


def test_quality_counts_and_bands(spark):
    clean = [(k, " ".join(words(k, 120 + k)), "aa") for k in range(150)]
    noise = [(900 + k, "".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyzABCXYZ  #$%<>|;=&", k=3000)), "aa") for k in range(4)]
    repeated = [(950, " ".join(words(1, 8) * 9), "aa"), (951, "one line here\none line here\n\n\nother <b>|", None)]
    got = {r.doc_id: r for r in perplexity.judge_quality(table(spark, [*clean, *noise, *repeated])).collect()}
    assert all(got[r[0]].kept for r in clean)
    assert not any(got[r[0]].kept or got[r[0]].base_failed for r in noise)
    assert got[950].base_failed and got[950].n_repeat_words == 72
    assert (got[951].n_words, got[951].word_chars, got[951].n_symbols, got[951].n_dup_lines) == (8, 31, 3, 1)


def test_quality_bands_count_copies_once(spark):
    clean = [(k, " ".join(words(k, 120 + k)), "aa") for k in range(150)]
    copied = words(5000, 400)
    copies = [(1000 + k, " ".join(copied), "aa") for k in range(300)]
    near = [(2000 + k, " ".join([*copied[:399], f"end{k}"]), "aa") for k in range(300)]
    pair = [(3000 + k, " ".join(words(7000 + min(k, 1), 200)), "bb") for k in range(20)]  # two texts, one of them copied
    got = perplexity.judge_quality(table(spark, [*clean, *copies, *near, *pair])).collect()
    assert len(got) == 770 and [r.doc_id for r in got if not r.kept] == []


def test_quality_model_holds_grams_by_count_and_works_in_parts(spark, scratch, monkeypatch):
    common = int.from_bytes(b"aaaaa", "big")
    grams = [(common, 50_000_000), *[(int.from_bytes(bytes([p]) + b"hing", "big"), 10) for p in b"tsw"]]
    table_ = spark.createDataFrame(grams, "gram bigint, c bigint")
    (whole,) = perplexity.kneser_ney(table_, f"{scratch}/whole")
    assert whole.score(np.array([g for g, _ in grams[1:]], np.uint64)).min() > -0.1
    monkeypatch.setattr(perplexity, "MOST_GRAMS", 2)
    parts = list(perplexity.kneser_ney(table_, f"{scratch}/parts"))
    texts = [b"a thing", b"", b"aaaaaaa swing"]
    assert len(parts) > 1 and np.allclose(sum(p.texts(texts) for p in parts), whole.texts(texts))


@pytest.mark.parametrize("least", [1, 4])
def test_quality_chances_add_up_to_one(spark, scratch, monkeypatch, least):
    """Of all next bytes, after every held context and after unknown ones, although rare grams are not held."""
    monkeypatch.setattr(perplexity, "LEAST_COUNT", least)
    docs = spark.createDataFrame([(" ".join(words(k, 40)),) for k in range(30)], "text string")
    (model,) = perplexity.kneser_ney(count_grams(docs, 5, bytes), scratch)
    contexts = [b"    ", b"zqxj", b"a lo", *{t[k : k + 4] for t in (b" ".join(w.encode() for w in words(1, 40)),) for k in range(100)}]
    every = np.array([int.from_bytes(c + bytes([b]), "big") for c in contexts for b in range(256)], np.uint64)
    assert np.allclose((10 ** model.score(every)).reshape(-1, 256).sum(axis=1), 1, atol=1e-3)


def test_quality_model_equals_a_direct_computation(spark, scratch, monkeypatch):
    monkeypatch.setattr(perplexity, "LEAST_COUNT", 1)
    text = "abracadabra, abracadabra! a cadaver; bread and abra " * 2 + "".join(random.Random(3).choices("abcdr ", k=900))
    padded = b"\0\0" + text.encode() + b"\0"
    levels = {3: Counter(padded[k : k + 3] for k in range(len(padded) - 2))}
    for n in (2, 1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    discounts = {}
    for n, counts in levels.items():
        n1, n2, n3, n4 = (sum(c == k for c in counts.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 and n3 and n4 else 0
        discounts[n] = [k - (k + 1) * y * b / a for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))] if y else [0.5] * 3

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts, after = levels[len(gram)], [(g, c) for g, c in levels[len(gram)].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        total, cut = sum(c for _, c in after), discounts[len(gram)]
        own = counts[gram] - cut[min(counts[gram], 3) - 1] if counts[gram] else 0
        return own / total + sum(cut[min(c, 3) - 1] for _, c in after) / total * chance(gram[1:])

    grams = count_grams(spark.createDataFrame([(text,)], "text string"), 3, bytes)
    (model,) = perplexity.kneser_ney(grams, scratch, order=3)
    asked = [*levels[3], b"zzz", b"abz", b"\0\0b"]
    got = 10 ** model.score(np.array([int.from_bytes(g, "big") for g in asked], np.uint64))
    assert np.allclose(got, [chance(g) for g in asked], rtol=1e-4)


def test_quality_is_the_same_in_parts(spark, monkeypatch):
    docs = table(spark, [*[(k, " ".join(words(k, 60)), "aa") for k in range(40)], *odd_rows()])

    def measures() -> list[tuple]:
        return sorted((str(r.doc_id), r.n_bytes, round(r.log_perplexity, 5), r.kept) for r in perplexity.judge_quality(docs).collect())

    whole = measures()
    monkeypatch.setattr(perplexity, "MOST_GRAMS", 3000)
    assert measures() == whole


def test_quality_of_odd_rows(spark):
    got = perplexity.judge_quality(table(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows())
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 10)
    assert perplexity.judge_quality(table(spark, [])).count() == 0


def labelled_texts() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts: insults make them toxic, and toxic ones name one group more often."""
    texts = []
    for k in range(300):
        own = words(k, 40)
        toxic = k % 4 == 0
        if toxic:
            own[5] = ("scumbag", "moron", "fool")[k % 3]
        if k % 8 == 0 or k % 50 == 1:
            own[9] = "muslims"
        texts.append((k, " ".join(own), int(toxic)))
    return [t[:2] for t in texts], [(t[0], t[2]) for t in texts]


def test_toxicity_finds_insults_and_spares_group_mentions(spark):
    texts, labels = labelled_texts()
    docs, marks = table(spark, [*texts, *odd_rows()[:3]]), spark.createDataFrame([*labels, (5, None), (999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, marks)
    neutral = " ".join([*words(1000, 20), "muslims", *words(1001, 20)])
    assert model.score("you " + neutral + " moron") > 0.5
    assert model.score(neutral) < toxicity.THRESHOLD
    unaware = toxicity.train_toxicity(docs, marks, penalty=0.0)

    def change(m: toxicity.ToxicityModel) -> float:
        return abs(m.score(neutral) - m.score(neutral.replace("muslims", "christians")))

    assert change(model) < 0.3 * change(unaware)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(texts) + 3 and all(0 <= r.score <= 1 for r in scores)


def test_toxicity_weights_minimise_their_loss(monkeypatch):
    """Against small steps in every direction, on made-up features; blocks of rows change nothing."""
    monkeypatch.setattr(toxicity, "BLOCK_ROWS", 7)
    random_ = np.random.default_rng(1)
    own = [np.flatnonzero(random_.random(5) < 0.4).tolist() for _ in range(60)]
    copies = [[4 - f for f in o] if k % 3 else None for k, o in enumerate(own)]
    y = (random_.random(60) < 0.4).astype(int)

    def matrix(rows: list) -> np.ndarray:
        return np.array([[f in (r or []) for f in range(5)] for r in rows], float)

    x, change = matrix(own), (matrix(copies) - matrix(own))[[c is not None for c in copies]]

    def loss(w: np.ndarray) -> float:
        score = x @ w[:5] + w[5]
        return np.log1p(np.exp(score)).sum() - score[y == 1].sum() + 0.05 * (w[:5] ** 2).sum() + ((change @ w[:5]) ** 2).sum()

    rows = [toxicity.FeatureRows(pa.array(r, pa.list_(pa.int32())), 5) for r in (own, copies)]
    found = toxicity.fit_logistic(rows[0], y, rows[1], np.flatnonzero([c is not None for c in copies]), 0.1, 2.0)
    assert all(loss(found) < loss(found + step) for step in [*(0.01 * np.eye(6)), *(-0.01 * np.eye(6))])


def test_toxicity_of_odd_rows(spark):
    texts, labels = labelled_texts()
    model = toxicity.train_toxicity(table(spark, [*texts, *odd_rows()]), spark.createDataFrame([*labels, (None, 1)], "doc_id bigint, toxic int"))
    got = toxicity.score_toxicity(table(spark, odd_rows()), model).collect()
    assert len(got) == len(odd_rows()) and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_toxicity_without_two_kinds_of_labels(spark, labels):
    model = toxicity.train_toxicity(table(spark, [(1, "a b")]), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert 0 <= model.score("a b") <= 1 and 0 <= model.score(None) <= 1


SYLLABLES = {"xx": ["ka", "to", "mi", "shi", "ra"], "yy": ["ber", "gen", "sch", "ung", "ein"], "zz": ["eau", "oir", "ment", "qué", "aux"]}


def invented(lang: str, seed: int, n: int) -> list[str]:
    random_ = random.Random(f"{lang}{seed}")
    return ["".join(random_.choices(SYLLABLES[lang], k=random_.randint(1, 4))) for _ in range(n)]


def test_languages_of_documents_and_of_words_in_mixed_texts(spark):
    rows = [(k, " ".join(invented(lang, k, 80)), lang) for k in range(240) for lang in [list(SYLLABLES)[k % 3]]]
    docs = table(spark, [*rows, *odd_rows(), (7, "12 ... 34")])
    model = language.train_language(docs.filter(F.col("doc_id") % 2 == 0))
    got = language.detect_language(docs, model).collect()
    truth = {r[0]: r[2] for r in rows}
    odd = [r for r in got if r.doc_id is not None and r.doc_id % 2 and r.doc_id > 7]
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in got if r.doc_id == 7} >= {"und"}
    mixed = invented("xx", 1000, 20) + invented("zz", 1001, 20)
    chance, _ = model.label_texts([" ".join(mixed).encode()])
    assert [model.languages[k] for k in chance.argmax(axis=1)] == ["xx"] * 20 + ["zz"] * 20


def test_training_sample_needs_little_memory_where_words_repeat():
    texts = [" ".join(words(k, 2000)).encode() for k in range(100)]
    tracemalloc.start()
    sample = language.Sample(texts, np.arange(100) % 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sample.known) == 200_000 and peak < 8 * sum(map(len, texts))


def test_word_chances_equal_a_sum_over_all_label_paths():
    random_ = np.random.default_rng(6)
    scores, moves = random_.normal(size=(2, 5, 3)), random_.normal(size=(3, 3))
    filled = np.array([[True] * 5, [True] * 3 + [False] * 2])
    got = language.chances(scores, moves, filled)[0]
    for row, length in enumerate(filled.sum(axis=1)):
        sums = np.zeros((length, 3))
        for path in product(range(3), repeat=int(length)):
            weight = np.exp(sum(scores[row, k, p] for k, p in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            sums[np.arange(length), path] += weight
        assert np.allclose(got[row, :length], sums / sums.sum(axis=1, keepdims=True))


def test_every_one_of_many_languages_is_learnt(spark):
    def text(lang: int, seed: int) -> str:
        random_ = random.Random(1000 * lang + seed)
        own = ["".join(random.Random(f"{lang} {k}").choices("abcdefghijklmnopqrstuvwxyz", k=3)) for k in range(12)]
        return " ".join("".join(random_.choices(own, k=random_.randint(1, 3))) for _ in range(60))

    rows = [(10 * lang + k, text(lang, k), f"l{lang}") for lang in range(130) for k in range(6)]
    docs = table(spark, rows)
    model = language.train_language(docs.filter(F.col("doc_id") % 10 > 0))
    got = language.detect_language(docs.filter(F.col("doc_id") % 10 == 0), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {10 * lang: f"l{lang}" for lang in range(130)}


def test_languages_without_labels(spark):
    docs = table(spark, [(1, "a b", None), (2, None, "xx")])
    assert {r.lang_pred for r in language.detect_language(docs, language.train_language(docs)).collect()} == {"und"}
