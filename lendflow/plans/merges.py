"""Incremental maintenance of curated tables from new batches and extracts.

* Payments: each batch of the raw feed is typed and inserted by slip number
  (``folio``); a slip the table already holds is not added again, so
  redeliveries and repeated merges change nothing.
* Borrowers: each extract is cleaned and stored; the current table holds, per
  borrower id, the record saved last, however late its extract arrived.
* Loan totals: each month of arrivals adds one row per loan that it pays to, with
  the loan's totals so far; a loan's current totals are its latest row.

All keep one partition folder per batch and only ever replace the partition
of the batch being merged, which makes a restarted merge safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.convert import month_text
from lendflow.operators.joins import broadcast_if_small
from lendflow.operators.merge import (
    BATCH,
    MAX_BROADCAST_KEYS,
    append_versions,
    insert_new_keys,
    latest_versions,
    read_batches,
)
from lendflow.operators.windows import keep_first
from lendflow.plans.curate import clean_borrowers
from lendflow.plans.payments import typed_payments
from lendflow.sources.parquet import cut_lineage
from lendflow.sources.tables import schema_of

# Month in which a slip was received, which its copies share.
ARRIVAL_MONTH = "arrival_month"
# The borrower id as delivered, beside the curated 32-bit ``ID``, which is NULL for larger ids.
SOURCE_ID = "SOURCE_ID"
# When a borrower record was saved, and its number, which orders records saved at once.
SAVED = ("CAPTURADO", "SECUENCIA")
LOAN_TOTALS = schema_of("loan_id int, payments bigint, paid double, first_paid date, last_paid date, batch string")


def typed_payment_rows(payments: DataFrame) -> DataFrame:
    """Raw payments as the curated typed payment rows, keyed by slip number, with their month of arrival."""
    typed = typed_payments(payments)
    return typed.select(
        "folio",
        F.col("paid_on").alias("FECHA_PAGO"),
        F.col("amount").cast("float").alias("CANTIDAD"),
        F.col("loan_id").alias("SOLICITUD_ID"),
        F.trunc("recibido", "month").alias(ARRIVAL_MONTH),
    )


def merge_payment_batch(table_path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Insert the slips of a raw payment batch that the typed table does not hold yet.

    Only the table's slips of the batch's own months of arrival are read.
    """
    return insert_new_keys(table_path, typed_payment_rows(batch), batch_id, ["folio"], ARRIVAL_MONTH)


def merged_payments(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed payment table: one row per slip merged so far."""
    return read_batches(spark, table_path).drop(BATCH, ARRIVAL_MONTH)


def merge_borrower_extract(table_path: str, extract: DataFrame, extract_id: int) -> None:
    """Store a cleaned borrower extract, replacing an earlier run of it."""
    append_versions(table_path, clean_borrowers(extract.withColumn(SOURCE_ID, F.col("id"))), extract_id)


def current_borrowers(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per borrower id: the record saved last, ties to the greatest record number."""
    latest = latest_versions(spark, table_path, [SOURCE_ID], [F.col(c).desc() for c in SAVED])
    return latest.drop(SOURCE_ID, "EXTRACTO", *SAVED)


# Loan totals, kept current month by month.


def monthly_loan_changes(payments: DataFrame) -> DataFrame:
    """What each month of arrivals brings to each loan, as totals of that month alone.

    Copies of a slip share their time of arrival, so each slip falls in one month.
    """
    slips = payments.select("folio", "fecha", "cantidad", "prestamo", "recibido").distinct()
    typed = typed_payments(slips).filter(F.col("loan_id").isNotNull())
    return typed.groupBy(month_text("recibido").alias(BATCH), "loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"),
        F.min("paid_on").alias("first_paid"),
        F.max("paid_on").alias("last_paid"),
    )


_ADD_UP = {"payments": F.sum, "paid": F.sum, "first_paid": F.min, "last_paid": F.max}


def load_loan_totals(table_path: str, payments: DataFrame) -> None:
    """Replace the table by the totals of all months in ``payments``, computed together."""
    so_far = Window.partitionBy("loan_id").orderBy(BATCH)
    totals = monthly_loan_changes(payments).withColumns({name: add(name).over(so_far) for name, add in _ADD_UP.items()})
    totals.hint("rebalance", BATCH).write.partitionBy(BATCH).mode("overwrite").parquet(table_path)


def merge_loan_totals(table_path: str, payments: DataFrame, month: str) -> DataFrame:
    """Bring the totals up to date with the payments that arrived in ``month`` (``yyyy-MM``); returns the loans that changed.

    Only totals of earlier months and of loans in the batch are read, and only
    the month's own rows are written, so a repeated month changes nothing.
    """
    spark = payments.sparkSession
    changes = cut_lineage(monthly_loan_changes(payments).filter(F.col(BATCH) == F.lit(month)).drop(BATCH))
    held = loan_totals(spark, table_path)
    if held is not None:
        loans = broadcast_if_small(changes.select("loan_id"), MAX_BROADCAST_KEYS)
        earlier = held.filter(F.col(BATCH) < F.lit(month)).join(loans, "loan_id", "left_semi")
        changes = changes.unionByName(keep_first(earlier, ["loan_id"], [F.desc(BATCH)]).drop(BATCH))
    path = f"{table_path.rstrip('/')}/{BATCH}={month}"
    changes.groupBy("loan_id").agg(*[add(name).alias(name) for name, add in _ADD_UP.items()]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def loan_totals(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Every month's changed loans with their totals at its end; None before the first month."""
    rows = read_batches(spark, table_path, LOAN_TOTALS)
    return None if rows is None else rows.select(BATCH, "loan_id", *_ADD_UP)
