"""Merging batches into Parquet tables without a table format that supports MERGE.

A merged table is a folder of batch partitions (``batch=<id>``). Writing a
batch only ever replaces its own partition, so rerunning a batch after a
failure, or merging it twice, leaves the table as one clean run would.

* :func:`insert_new_keys` adds only rows whose key the table does not hold
  yet (insert-only merge, for feeds that redeliver identical rows).
* :func:`append_versions` with :func:`latest_versions` keeps every version
  and reads the newest one per key (upsert, resolved on read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.operators.joins import broadcast_if_small
from lendflow.sources.parquet import cut_lineage

BATCH = "batch"
# Batch keys are broadcast to filter the table's keys when there are at most
# this many; a key column of longs stays within a few tens of MB.
MAX_BROADCAST_KEYS = 2_000_000


def _batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH}={int(batch_id)}"


def read_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """All batch partitions of a merged table, or None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", table_path).parquet(f"{table_path.rstrip('/')}/{BATCH}=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def insert_new_keys(
    table_path: str, batch: DataFrame, batch_id: int, keys: Sequence[str], period: str | None = None
) -> DataFrame:
    """Add the rows of ``batch`` whose key the table does not hold; return the new rows written.

    Keys already present in earlier batches are skipped, and a key repeated
    within the batch is written once. The batch's own partition is excluded
    from the comparison, so a rerun rewrites the same rows. The table's keys
    are first cut to those of the batch with a semi-join that broadcasts the
    batch's keys when they are few, so the table is scanned but not shuffled.

    ``period`` names a column, such as the month of arrival, that is the same
    in all rows of a key and has few values. The table is then laid out by it,
    and only folders of the batch's own periods are read.

    The batch is computed once, to the checkpoint folder.
    """
    spark = batch.sparkSession
    keys = list(keys)
    fresh = cut_lineage(batch.dropDuplicates(keys))
    existing = read_batches(spark, table_path)
    if existing is not None:
        batch_keys = broadcast_if_small(fresh.select(*keys), MAX_BROADCAST_KEYS)
        others = existing.filter(F.col(BATCH) != F.lit(int(batch_id)))
        if period:
            periods = [r[0] for r in fresh.select(period).distinct().collect()]
            others = others.filter(F.col(period).isin(periods) | F.col(period).isNull())
        held = others.select(*keys).join(batch_keys, keys, "left_semi")
        fresh = fresh.join(held, keys, "left_anti")
    writer = fresh.hint("rebalance", period).write.partitionBy(period) if period else fresh.write
    writer.mode("overwrite").parquet(_batch_path(table_path, batch_id))
    return spark.read.parquet(_batch_path(table_path, batch_id))


def append_versions(table_path: str, batch: DataFrame, batch_id: int) -> None:
    """Store ``batch`` as the versions of batch ``batch_id``, replacing an earlier run of it."""
    batch.write.mode("overwrite").parquet(_batch_path(table_path, batch_id))


def latest_versions(
    spark: SparkSession, table_path: str, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """One row per key: the first in ``order``, by default the row from the newest batch holding it.

    Planned as a per-key top-1, which Spark limits within each task before
    the shuffle.
    """
    versions, order = read_batches(spark, table_path), order or [F.desc(BATCH)]
    ranked = versions.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("__rn") == 1).drop("__rn", BATCH)
