"""Streaming enrichment of arriving loan decisions.

Decisions arrive as files; applications are a complete table known before
the stream starts. Each micro-batch of decisions is cleaned and joined to
the applications that it names, producing exactly the rows of the batch
enrichment. A batch has a folder of its own in the curated table, which is
replaced if the batch is run again, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.joins import broadcast_if_small
from lendflow.operators.merge import BATCH, read_batches
from lendflow.plans.curate import clean_applications, clean_decisions
from lendflow.plans.enrich import applications_expanded
from lendflow.streaming.feed import read_table_stream, run_to_completion, write_changes


def enriched_decisions(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """A batch of raw decisions joined to raw applications, both cleaned on the way.

    Applications are first cut to those that the batch names; a batch with few
    ids has them broadcast, so the large table is read but never shuffled.
    """
    cleaned = clean_decisions(decisions)
    named = broadcast_if_small(cleaned.select(F.col("SOLICITUD_ID").alias("ID")).distinct())
    return applications_expanded(cleaned, clean_applications(applications).join(named, "ID", "left_semi"))


def land_enriched_decisions(
    spark: SparkSession,
    source_dir: str,
    applications: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append enriched decisions as they arrive; returns the curated table."""
    write = write_changes(sink_dir)
    stream = read_table_stream(spark, source_dir, "solicitudes_procesadas", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(enriched_decisions(batch, applications), batch_id))
    run_to_completion(writer, checkpoint_dir)
    return read_batches(spark, sink_dir).drop(BATCH)
