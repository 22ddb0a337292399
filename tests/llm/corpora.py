"""Small document tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, n_words int, node string, score double"


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of (doc_id, text[, lang]), with further columns whose names operators use themselves."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, 7, "x", 0.5) for r in rows], SCHEMA)


def words(seed: int, n: int, vocabulary: int = 500) -> list[str]:
    """Invented words of a fixed vocabulary, frequent ones first."""
    random_ = random.Random(seed)
    names = ["".join(random.Random(k).choices("aeioulmnrst", k=2 + k % 7)) for k in range(vocabulary)]
    return [names[int(vocabulary * random_.random() ** 3)] for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, null and repeated ids, repeated rows, symbols, and a very long text."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (None, "some words without an id"), (None, None), (4, "One two, three! ..."),
        (4, "One two, three! ..."), (4, "another text of the same id"), (5, "漢字 naïve ÉCOLE 😀 x\x1fy"), (6, " ".join(words(6, 30_000))),
    ]
