"""Whole-lake jobs: stage the raw files, curate every table, derive the reports.

Every step replaces its output tables as a whole, and each step reads the
tables the previous step wrote rather than recomputing them, so a run that
stops anywhere can simply be started again: it rewrites the same tables and
Spark's overwrite removes anything the stopped run left half-written.

The functions return one row per written table with its row count, counted
from the written Parquet.

Tables of one step do not depend on each other, so their jobs are submitted
together from a small thread pool; Spark runs them side by side, which keeps
the cluster busy while a small table (the bank list, the plazas) finishes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.plans import curate, enrich
from lendflow.sources.csv import NULL_WORDS, read_csv, write_typed
from lendflow.sources.parquet import (
    new_workspace,
    publish,
    read_raw,
    read_sample,
    read_table,
)
from lendflow.sources.tables import (
    APPLICATIONS,
    APPLICATIONS_EXPANDED,
    BANKS,
    BORROWERS,
    BORROWERS_EXPANDED,
    CSV_ENCODINGS,
    CURATED,
    CURATED_NAMES,
    DECISIONS,
    MULTILINE_SOURCES,
    PAYMENTS,
    PAYMENTS_TYPED,
    PLAZAS,
    PRODUCT_RATES,
    RAW_SCHEMAS,
    RAW_TABLES,
    SAMPLES,
    STAGE,
    layer_path,
)


def row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """``(table, rows)`` for each written Parquet table, counted from its files."""
    frames = [spark.read.parquet(path).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name, path in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def run_together(tasks: Iterable[Callable[[], object]], max_parallel: int = 8) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The first failure is raised once every task has finished.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def stage_path(lake_root: str, table: str) -> str:
    """Stage-layer path of a raw table: the same ``<table>.parquet`` layout as a raw folder."""
    return layer_path(lake_root, STAGE, f"{table}.parquet")


def stage_sources(spark: SparkSession, source_files: Mapping[str, str], lake_root: str) -> DataFrame:
    """Read each raw CSV source with its declared schema and write it to the stage layer.

    The plaza file is decoded from code page 850; the borrower file keeps the
    line breaks inside its quoted addresses. Returns ``(table, rows)``.
    """

    def stage_one(table: str, path: str) -> Callable[[], None]:
        def run() -> None:
            df = read_csv(
                spark,
                path,
                schema=RAW_SCHEMAS[table],
                multiline=table in MULTILINE_SOURCES,
                encoding=CSV_ENCODINGS.get(table, "UTF-8"),
            )
            df.write.mode("overwrite").parquet(stage_path(lake_root, table))

        return run

    run_together(stage_one(table, path) for table, path in source_files.items())
    return row_counts(spark, {table: stage_path(lake_root, table) for table in source_files})


def stage_undeclared_sources(spark: SparkSession, source_files: Mapping[str, str], lake_root: str) -> DataFrame:
    """Write CSV sources without declared schemas to the stage layer, typed by all their values.

    Returns ``(table, column, type, nulls)``. Encodings and multi-line fields
    are handled as in :func:`stage_sources`.
    """

    def stage_one(table: str, path: str) -> Callable[[], list[tuple]]:
        def run() -> list[tuple]:
            texts = read_csv(
                spark, path, multiline=table in MULTILINE_SOURCES, encoding=CSV_ENCODINGS.get(table, "UTF-8"), null_tokens=NULL_WORDS
            )
            return [(table, *column) for column in write_typed(texts, stage_path(lake_root, table))]

        return run

    rows = [row for found in run_together(stage_one(t, path) for t, path in source_files.items()) for row in found]
    return spark.createDataFrame(rows, "table string, column string, type string, nulls bigint")


def curate_all_tables(spark: SparkSession, stage_root: str, lake_root: str) -> DataFrame:
    """Clean the six raw tables under ``stage_root`` into the curated layer, each with a sample.

    Returns ``(table, rows)`` with the curated names.
    """
    return row_counts(spark, curate_tables(spark, stage_root, lake_root))


def curate_tables(spark: SparkSession, stage_root: str, lake_root: str) -> dict[str, str]:
    """Clean and publish the six raw tables concurrently; returns the curated paths."""
    run_together(lambda table=table: curate.curate(spark, stage_root, table, lake_root) for table in RAW_TABLES)
    return {CURATED_NAMES[t]: layer_path(lake_root, CURATED, CURATED_NAMES[t]) for t in RAW_TABLES}


def derive_tables(spark: SparkSession, lake_root: str) -> dict[str, str]:
    """Build the four derived tables from the curated layer; returns their paths."""

    def cur(table: str) -> DataFrame:
        return read_table(spark, lake_root, CURATED, CURATED_NAMES[table])

    derived = {
        BORROWERS_EXPANDED: enrich.borrowers_expanded(cur(BORROWERS), cur(BANKS), cur(PLAZAS)),
        APPLICATIONS_EXPANDED: enrich.applications_expanded(cur(DECISIONS), cur(APPLICATIONS)),
        PAYMENTS_TYPED: enrich.payments_typed(cur(PAYMENTS)),
        PRODUCT_RATES: enrich.product_rate_range(cur(APPLICATIONS)),
    }
    run_together(lambda name=name, df=df: publish(df, lake_root, name) for name, df in derived.items())
    return {name: layer_path(lake_root, CURATED, name) for name in derived}


def full_refresh(spark: SparkSession, source_files: Mapping[str, str], lake_root: str) -> DataFrame:
    """Raw files to stage, curated and derived tables under ``lake_root``; safe to rerun.

    Returns ``(table, rows)`` for the six curated and four derived tables.
    """
    stage_sources(spark, source_files, lake_root)
    stage_root = layer_path(lake_root, STAGE, "").rstrip("/")
    written = curate_tables(spark, stage_root, lake_root)
    written.update(derive_tables(spark, lake_root))
    return row_counts(spark, written)


def publish_samples(df: DataFrame, lake_root: str, name: str, n: int = 10, order_by=None) -> DataFrame:
    """Publish ``df`` with a CSV sample and return the sample's rows read back with the table's schema."""
    written = publish(df, lake_root, name, sample_rows=n, order_by=order_by)
    return read_sample(df.sparkSession, layer_path(lake_root, SAMPLES, name), written.schema)


def run_curate_all_tables(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Curate the raw tables under ``root`` (already in the stage layout) into a lake."""
    return curate_all_tables(spark, root, lake_root or new_workspace(spark, "curate-all"))


def run_publish_samples(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish curated payments and return their CSV sample, as read back."""
    cleaned = curate.clean_payments(read_raw(spark, root, PAYMENTS))
    return publish_samples(cleaned, lake_root or new_workspace(spark, "publish-samples"), CURATED_NAMES[PAYMENTS])



# Reference SQL over the raw tables: cleaning keeps every row.
CURATE_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{CURATED_NAMES[t]}' AS \"table\", count(*) AS rows FROM {t}" for t in RAW_TABLES
)
