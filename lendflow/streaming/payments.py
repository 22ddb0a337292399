"""Streaming jobs over the arriving payment feed.

Each job reads a folder that receives payment files, keeps its progress and
state in a checkpoint folder, and can be stopped and started again at any
point. The ``land_*`` functions process everything available and return the
sink's current content; their ``*_stream`` builders give the streaming
DataFrame for a continuously running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_date, parse_loan_id
from lendflow.streaming.feed import (
    EVENT_TIME,
    append_files,
    arrival_instant,
    compact_changes,
    distinct_slips,
    instant_to_wall_clock,
    latest_changes,
    read_payment_stream,
    update_changes,
)

LATE_AFTER_DAYS = 7
_DAY_MICROS = 86_400_000_000


def typed_slips(stream: DataFrame) -> DataFrame:
    """Distinct slips with loan id, payment date and amount parsed."""
    return distinct_slips(stream).select(
        "folio",
        "recibido",
        EVENT_TIME,
        parse_loan_id("prestamo").alias("loan_id"),
        parse_date("fecha").alias("paid_on"),
        F.col("cantidad").alias("amount"),
    )


def typed_payments_stream(stream: DataFrame) -> DataFrame:
    """One typed row per slip, as the curated typed payment table holds them."""
    return typed_slips(stream).select(
        "folio",
        F.col("paid_on").alias("FECHA_PAGO"),
        F.col("amount").cast("float").alias("CANTIDAD"),
        F.col("loan_id").alias("SOLICITUD_ID"),
    )


def daily_totals_stream(stream: DataFrame) -> DataFrame:
    """Running payments and amount per payment date; late payments update old days."""
    return (
        typed_slips(stream)
        .filter(F.col("paid_on").isNotNull())
        .groupBy("paid_on")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )


def loan_totals_stream(stream: DataFrame) -> DataFrame:
    """Running payments and amount per loan; the hot loan is one state key like any other."""
    return (
        typed_slips(stream)
        .filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    )


def late_payments_stream(stream: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Slips that arrived more than ``after_days`` days after their payment date."""
    slips = typed_slips(stream).filter(F.col("paid_on").isNotNull())
    lateness = F.unix_micros(F.col(EVENT_TIME)) - F.unix_micros(arrival_instant(F.col("paid_on").cast("timestamp_ntz")))
    return slips.filter(lateness > F.lit(after_days * _DAY_MICROS)).select(
        "folio",
        "loan_id",
        "paid_on",
        "recibido",
        F.floor(lateness / F.lit(_DAY_MICROS)).cast("int").alias("days_late"),
    )


def hourly_rows_stream(stream: DataFrame) -> DataFrame:
    """Rows arriving per hour, copies included, also those landed much later."""
    return (
        stream.groupBy(F.window(EVENT_TIME, "1 hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(instant_to_wall_clock("window.start").alias("hour_start"), "rows")
    )


def hourly_folios_stream(stream: DataFrame) -> DataFrame:
    """Distinct folios arriving per hour (a copy arrives in the hour of its original)."""
    return (
        distinct_slips(stream)
        .groupBy(F.window(EVENT_TIME, "1 hour"))
        .agg(F.count(F.lit(1)).alias("folios"))
        .select(instant_to_wall_clock("window.start").alias("hour_start"), "folios")
    )


def land_typed_payments(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Append one typed row per slip to a curated table; returns the table."""
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    return append_files(typed_payments_stream(stream), sink_dir, checkpoint_dir)


def land_daily_payment_totals(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger=None, compact=False
) -> DataFrame:
    """Keep per-day totals current; returns the totals after everything available.

    With ``compact`` the run ends by writing a snapshot of the totals.
    """
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    update_changes(daily_totals_stream(stream), sink_dir, checkpoint_dir)
    if compact:
        compact_changes(spark, sink_dir, ["paid_on"])
    return latest_changes(spark, sink_dir, ["paid_on"]).select(
        "paid_on", "payments", F.coalesce("amount", F.lit(0.0)).alias("amount")
    )


def land_loan_running_totals(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger=None, compact=False
) -> DataFrame:
    """Keep per-loan totals current; returns the totals after everything available.

    With ``compact`` the run ends by writing a snapshot of the totals.
    """
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    update_changes(loan_totals_stream(stream), sink_dir, checkpoint_dir)
    if compact:
        compact_changes(spark, sink_dir, ["loan_id"])
    return latest_changes(spark, sink_dir, ["loan_id"]).select(
        "loan_id", "payments", F.coalesce("paid", F.lit(0.0)).alias("paid")
    )


def land_late_payment_audit(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Append each late slip once to an audit table; returns the table."""
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    return append_files(late_payments_stream(stream), sink_dir, checkpoint_dir)


def land_hourly_arrivals(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Rows and distinct folios per arrival hour.

    Two small aggregating queries share the source: one counts every row,
    the other counts folios after deduplication.
    """
    rows = hourly_rows_stream(read_payment_stream(spark, source_dir, max_files_per_trigger))
    folios = hourly_folios_stream(read_payment_stream(spark, source_dir, max_files_per_trigger))
    update_changes(rows, f"{sink_dir}/rows", f"{checkpoint_dir}/rows")
    update_changes(folios, f"{sink_dir}/folios", f"{checkpoint_dir}/folios")
    current_rows = latest_changes(spark, f"{sink_dir}/rows", ["hour_start"])
    current_folios = latest_changes(spark, f"{sink_dir}/folios", ["hour_start"])
    return current_rows.join(current_folios, "hour_start", "left").select(
        "hour_start", "rows", F.coalesce("folios", F.lit(0)).cast("long").alias("folios")
    )
