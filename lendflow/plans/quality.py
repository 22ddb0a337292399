"""Data-quality reports over the six raw tables: profiles, copies and repeated keys.

Every table is read once per report. Per-column distinct counts are computed
in one aggregate per table (Spark expands each row once per column and
deduplicates map-side), not in one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources.parquet import read_raw
from lendflow.sources.tables import APPLICATIONS, BANKS, BORROWERS, DECISIONS, PAYMENTS, PLAZAS, RAW_TABLES

# The key column of each raw table.
TABLE_KEYS = {
    BANKS: "digitos",
    PLAZAS: "digitos",
    BORROWERS: "id",
    APPLICATIONS: "id",
    DECISIONS: "solicitud_id",
    PAYMENTS: "folio",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_profile_of(name: str, df: DataFrame) -> DataFrame:
    """One row per column of one table: rows, NULLs and distinct non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count(col).alias(f"__filled{i}"))
        aggs.append(F.count_distinct(col).alias(f"__distinct{i}"))
    summary = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    (F.col("__rows") - F.col(f"__filled{i}")).alias("nulls"),
                    F.col(f"__distinct{i}").alias("distinct"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("p")
    return summary.select(F.lit(name).alias("table"), F.col("__rows").alias("rows"), per_column).select(
        "table", "p.column", "rows", "p.nulls", "p.distinct"
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values for every column of every table."""
    return _union([column_profile_of(name, df) for name, df in tables.items()])


def duplicate_rows_of(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and extra copies of one table."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows_of(name, df) for name, df in tables.items()])


def repeated_keys_of(name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values of one table that occur on two or more rows; NULL keys are left out.

    Rows are counted by the key as it is, since texts take more of a task's
    memory than numbers; only repeated keys become text.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(F.lit(name).alias("table"), F.col("key").cast("string").alias("key"), "rows")
    )


def repeated_key_report(tables: dict[str, DataFrame], keys: dict[str, str] = TABLE_KEYS) -> DataFrame:
    return _union([repeated_keys_of(name, df, keys[name]) for name, df in tables.items()])


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(raw_tables(spark, root))


def run_duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report(raw_tables(spark, root))


def run_repeated_key_report(spark: SparkSession, root: str) -> DataFrame:
    return repeated_key_report(raw_tables(spark, root))


_COLUMNS = {
    BANKS: ("digitos", "banco"),
    PLAZAS: ("digitos", "plaza"),
    BORROWERS: ("id", "nombre", "direccion", "cp", "fecha_nacimiento", "empleo", "empleador", "correo", "banco", "plaza", "clabe"),
    APPLICATIONS: ("id", "fecha", "fecha_in", "fecha_lim", "monto", "producto", "taza", "descripcion", "fecha_pago", "solicitante"),
    DECISIONS: ("fecha_aprobado", "fecha_solicitud", "fecha_limite", "monto_solicitado", "monto_aprobado", "solicitud_id", "respuesta"),
    PAYMENTS: ("folio", "fecha", "cantidad", "prestamo", "canal", "recibido"),
}

# Reference SQL over the raw tables.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS \"distinct\" FROM {t}"
    for t in RAW_TABLES
    for c in _COLUMNS[t]
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies"
    for t in RAW_TABLES
)

REPEATED_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST({k} AS VARCHAR) AS key, count(*) AS rows FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"
    for t, k in TABLE_KEYS.items()
)
