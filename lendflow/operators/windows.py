"""Per-key numbering and selection with window functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.sources.parquet import cut_lineage


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add 1, 2, ... within each key in ``order_by`` order, without gathering a key in one task.

    Rows are range-partitioned on (keys, order), which splits a key holding
    a large share of the data over several partitions. Each partition numbers
    its rows locally; a key's offset in a partition is the count of its rows
    in the partitions before it, taken from a small (key, partition) table.
    The partitioned rows are checkpointed once so that every use sees the
    same partition ids. Rows that tie on every ordering column get distinct
    numbers in an unspecified order, as with ``row_number``.
    """
    keys = list(keys)
    part = "__range_part"
    tagged = cut_lineage(df.repartitionByRange(*[F.col(k) for k in keys], *order_by).withColumn(part, F.spark_partition_id()))
    counts = tagged.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"__o_{k}") for k in keys],
        F.col(part).alias("__o_part"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
    )
    same = [tagged[k].eqNullSafe(offsets[f"__o_{k}"]) for k in keys] + [tagged[part] == offsets["__o_part"]]
    joined = tagged.join(offsets, reduce(lambda a, b: a & b, same))
    local = Window.partitionBy(*keys, part).orderBy(*order_by)
    numbered = joined.withColumn(name, (F.col("__offset") + F.row_number().over(local)).cast("int"))
    return numbered.drop(part, "__offset", "__o_part", *[f"__o_{k}" for k in keys])


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep each key's first row in ``order_by`` order.

    ``row_number() = 1`` lets Spark plan a partial group limit before the
    shuffle, so each task sends at most one row per key however large the key.
    """
    tmp = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(tmp, F.row_number().over(w)).filter(F.col(tmp) == 1).drop(tmp)


PART_ROWS = 100_000


def in_bounded_parts(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, dealt out by ``key`` with about ``PART_ROWS`` of them in a part.

    Windows and sorts by ``key`` that follow then need the same memory per task
    however large the table is, whatever number of parts the session is set to.
    """
    return df.repartition(max(1, -(-rows // PART_ROWS)), key)
