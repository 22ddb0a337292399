"""Shared pieces of the streaming jobs: sources, event time, deduplication and sinks.

Event time. Arrival times are stored without a zone (``timestamp_ntz``), but
watermarks need a ``timestamp``. :func:`arrival_instant` reads the stored
wall-clock value as UTC microseconds, which is the same in every session
time zone, and :func:`instant_to_wall_clock` turns window bounds back.

Deduplication. A redelivered slip is an exact copy of the original and may
come at any later time, as may files that were held up. Money must not vanish,
so no watermark discards rows: the state remembers every folio. It grows by a
few bytes per slip; long-running deployments keep it on disk with Spark's
RocksDB state store.

Sinks. Row-level results go to a Parquet file sink, which commits each
micro-batch through its metadata log: a restarted query neither loses nor
repeats rows. Aggregates run in update mode and each micro-batch's changed
groups are written to ``<sink>/batch=<id>``, replacing that folder if the
batch is replayed after a failure; the current value of a group is its row
in the newest batch (:func:`latest_changes`). :func:`compact_changes` writes
a snapshot of all current values, after which reads start from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendflow.operators.merge import BATCH, read_batches
from lendflow.sources.tables import RAW_SCHEMAS

EVENT_TIME = "arrived"


_DAY_MICROS = 86_400_000_000


def arrival_instant(col) -> Column:
    """A ``timestamp_ntz`` wall-clock value as a ``timestamp`` instant, read as UTC.

    Built from the value's date and time fields, so no session time zone is
    involved: a wall-clock time that a daylight-saving change skips in the
    session's zone still maps to its own instant.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )


def instant_to_wall_clock(col) -> Column:
    """Inverse of :func:`arrival_instant`, by arithmetic on UTC microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    days = F.floor(micros / F.lit(_DAY_MICROS))
    rest = micros - days * F.lit(_DAY_MICROS)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    seconds = (F.pmod(rest, F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.pmod(F.floor(rest / F.lit(60_000_000)), F.lit(60)).cast("int"),
        seconds,
    )


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files of a raw table, read as a stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving payment files as a stream, with the arrival instant as event time."""
    stream = read_table_stream(spark, source_dir, "pagos", max_files_per_trigger)
    return stream.withColumn(EVENT_TIME, arrival_instant("recibido"))


def distinct_slips(stream: DataFrame) -> DataFrame:
    """Each folio's first row, however late it or its copies arrive."""
    return stream.dropDuplicates(["folio"])


def run_to_completion(writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``.

    Deployments that run continuously use the same writer with a
    processing-time trigger instead.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(
    writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a writer as a long-running query that picks up new files every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(processingTime=interval)
    return writer.start(path) if path else writer.start()


def append_files(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append the stream's rows to a Parquet file sink and return everything it holds."""
    run_to_completion(stream.writeStream.format("parquet").outputMode("append"), checkpoint_dir, sink_dir)
    return stream.sparkSession.read.parquet(sink_dir)


def write_changes(sink_dir: str):
    """A ``foreachBatch`` function writing each micro-batch's changed groups to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/{BATCH}={int(batch_id)}")

    return write


def update_changes(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Run an aggregating stream in update mode, recording changed groups per micro-batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(write_changes(sink_dir))
    run_to_completion(writer, checkpoint_dir)


SNAPSHOTS = "snapshot"
UPTO = "upto"


def _snapshot_root(sink_dir: str) -> str:
    return f"{sink_dir.rstrip('/')}/{SNAPSHOTS}"


def _newest_snapshot(spark: SparkSession, sink_dir: str) -> int | None:
    try:
        snaps = spark.read.parquet(_snapshot_root(sink_dir))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    newest = snaps.agg(F.max(UPTO)).first()[0]
    return None if newest is None else int(newest)


def _current(spark: SparkSession, sink_dir: str, keys: list[str], through: int | None = None) -> DataFrame:
    versions = read_batches(spark, sink_dir)
    if versions is None:
        raise FileNotFoundError(f"no micro-batch has been recorded under {sink_dir}")
    if through is not None:
        versions = versions.filter(F.col(BATCH) <= F.lit(through))
    upto = _newest_snapshot(spark, sink_dir)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshot_root(sink_dir)}/{UPTO}={upto}").withColumn(BATCH, F.lit(upto))
        versions = versions.filter(F.col(BATCH) > F.lit(upto)).unionByName(snapshot)
    order = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return versions.withColumn("__rn", F.row_number().over(order)).filter(F.col("__rn") == 1).drop("__rn", BATCH)


def latest_changes(spark: SparkSession, sink_dir: str, keys: list[str]) -> DataFrame:
    """The current value of every group recorded by :func:`update_changes`.

    When a snapshot exists (:func:`compact_changes`), only the newest snapshot
    and the micro-batches after it are read.
    """
    return _current(spark, sink_dir, keys)


def compact_changes(spark: SparkSession, sink_dir: str, keys: list[str]) -> int:
    """Write the current value of every group as a snapshot; returns the last batch it covers.

    Later reads start from the newest snapshot, so their cost no longer grows
    with the number of micro-batches. Recorded batches are left in place, and
    batches recorded while the snapshot is written are read after it.
    """
    newest = int(read_batches(spark, sink_dir).agg(F.max(BATCH)).first()[0])
    _current(spark, sink_dir, keys, through=newest).write.mode("overwrite").parquet(
        f"{_snapshot_root(sink_dir)}/{UPTO}={newest}"
    )
    return newest
