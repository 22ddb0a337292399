"""Histories of records that change over time: versions, and what was valid on a day.

A key's records may be very many, so neither operator gathers them in one
task: versions are found within ranges of the ordered records and joined at the
ranges' borders, and the records valid on a day come from one row per key and
day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.sources.parquet import cut_lineage


def merge_versions(
    records: DataFrame, key: str, at: str, tiebreak: str, values: Sequence[str], version: str = "version"
) -> DataFrame:
    """One row per run of consecutive records of a key with equal ``values``.

    Records are ordered by ``at`` and ``tiebreak``; NULL equals NULL. Adds the
    number of the version, ``valid_from`` (``at`` of its first record) and
    ``valid_to`` (``valid_from`` of the key's next version, NULL for the last).

    Records are range-partitioned in that order and checkpointed once. What a
    range needs to know of its neighbours is one row per range, or two for keys
    that span several, and is broadcast.
    """
    part, before = "__part", "__before"
    order, state = F.struct(key, at, tiebreak), F.struct(*values)
    ranged = records.select(key, at, tiebreak, *values).repartitionByRange(key, at, tiebreak)
    ranged = cut_lineage(ranged.withColumn(part, F.spark_partition_id()))
    within = Window.partitionBy(part, key).orderBy(at, tiebreak)

    ends = ranged.groupBy(part).agg(F.max_by(F.struct(F.col(key).alias("key"), state.alias("state")), order).alias("__end"))
    ends = cut_lineage(ends)
    previous = ends.select(F.lead(part).over(Window.orderBy(part)).alias(part), "__end").filter(F.col(part).isNotNull())
    earlier = F.when(F.col("__end.key") == F.col(key), F.struct(F.col("__end.state").alias("state")))
    changes = (
        ranged.withColumn(before, F.lag(F.struct(state.alias("state"))).over(within))
        .join(F.broadcast(previous), part, "left")
        .withColumn(before, F.coalesce(before, earlier))
        .filter(F.col(before).isNull() | ~F.col(f"{before}.state").eqNullSafe(state))
        .drop(before, "__end")
    )

    spanning = changes.join(F.broadcast(ends.select(F.col("__end.key").alias(key)).distinct()), key, "left_semi")
    counts = spanning.groupBy(key, part).agg(F.count(F.lit(1)).alias("__n"), F.min(at).alias("__first"))
    by_part = Window.partitionBy(key).orderBy(part)
    borders = counts.select(
        key,
        part,
        F.sum("__n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
        F.lead("__first").over(by_part).alias("__later"),
    )
    return changes.join(F.broadcast(borders), [key, part], "left").select(
        key,
        (F.row_number().over(within) + F.coalesce("__offset", F.lit(0))).cast("int").alias(version),
        F.col(at).alias("valid_from"),
        F.coalesce(F.lead(at).over(within), F.col("__later")).alias("valid_to"),
        *values,
    )


def as_of_join(
    facts: DataFrame, day: str, records: DataFrame, key: str, at: str, tiebreak: str, values: Sequence[str]
) -> DataFrame:
    """``facts`` with the ``values`` of their key's latest record at or before the end of ``day``.

    ``at`` is a timestamp; ties go to the greatest ``tiebreak``. Facts without
    such a record get NULLs. Each record is valid from its day until the day
    before the next one, so every fact meets exactly one record, whatever their
    numbers.
    """
    since, until, name = "__since", "__until", "__key"
    daily = records.select(F.col(key).alias(name), at, tiebreak, *[v for v in values if v not in (at, tiebreak)], F.to_date(at).alias(since))
    latest = Window.partitionBy(name, since).orderBy(F.desc(at), F.desc(tiebreak))
    daily = daily.withColumn("__rn", F.row_number().over(latest)).filter("__rn = 1")
    valid = daily.select(
        name, since, F.struct(*values).alias("__values"), F.lead(since).over(Window.partitionBy(name).orderBy(since)).alias(until)
    )
    held = (facts[key] == valid[name]) & (facts[day] >= valid[since]) & (valid[until].isNull() | (facts[day] < valid[until]))
    return facts.join(valid, held, "left").select(*[facts[c] for c in facts.columns], *[F.col("__values")[v].alias(v) for v in values])
