"""Removes documents that an operator has rejected, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import broadcast_if_small
from lendflow.sources.parquet import cut_lineage

MOST_BROADCAST = 1_000_000  # rejected keys of 16 bytes


def _keys(docs: DataFrame) -> DataFrame:
    """The distinct keys of ``docs``, found once although they are counted before they are joined."""
    return broadcast_if_small(cut_lineage(docs.select("doc_id", "text_key").distinct()), MOST_BROADCAST)


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``text_key`` (hash of the text) are in ``rejected``.

    Null ids match null ids. All rows of a repeated document go together.
    """
    keys = _keys(rejected).alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_key"))
    return docs.alias("d").join(keys, same, "left_anti")


def keep_one_row(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with a single row for each ``doc_id`` and ``text_key`` in ``repeated``; other rows are untouched."""
    keys = _keys(repeated).alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_key"))
    single = docs.alias("d").join(keys, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.alias("d").join(keys, same, "left_anti").unionByName(single)
