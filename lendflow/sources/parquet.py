"""Parquet tables and human-readable CSV samples.

Writers always replace a table as a whole. Spark's commit protocol publishes
a table only when its job commits, and ``overwrite`` removes whatever an
earlier, stopped run left behind, so rerunning a job gives the same folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendflow.sources.tables import CURATED, SAMPLES, layer_path, raw_path


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(raw_path(root, name))


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table of one layer of a lake root."""
    return spark.read.parquet(layer_path(root, layer, name))


def write_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Replace a whole table of a layer; returns its folder."""
    path = layer_path(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return path


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; the first ``n`` in ``order_by`` order when one is given.

    An ordered limit plans as a distributed top-k, never a global sort.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def write_sample(df: DataFrame, path: str, n: int = 10, order_by: Sequence[str] | None = None) -> str:
    """Write at most ``n`` rows as one headed CSV file in its own folder.

    Fields are quoted with inner quotes doubled and keep their outer spaces,
    so the file reads back to the same values.
    """
    (
        limit_rows(df, n, order_by)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_sample(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sample written by :func:`write_sample` with the table's schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def publish(
    df: DataFrame,
    root: str,
    name: str,
    sample_rows: int = 10,
    order_by: Sequence[str] | None = None,
    layer: str = CURATED,
) -> DataFrame:
    """Write ``df`` as a curated table plus a CSV sample; return the written table.

    The sample is taken from the written Parquet, not recomputed from ``df``,
    so the transformation runs once and the sample is a subset of the table.
    """
    spark = df.sparkSession
    write_table(df, root, layer, name)
    written = read_table(spark, root, layer, name)
    write_sample(written, layer_path(root, SAMPLES, name), sample_rows, order_by)
    return written


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return path.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/lendflow/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and continue from there.

    Used by iterative jobs so the plan does not grow with every iteration and a
    lost executor does not force a recomputation from the first step.
    """
    spark = spark or df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return df.checkpoint(eager=True)
