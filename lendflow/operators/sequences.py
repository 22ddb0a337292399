"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
a key holding a third of the data would stall the job. These operators split
each key's sequence into day buckets instead:

1. per (key, day) totals are aggregated (partial aggregation map-side);
2. the small per-day table is ordered within each key to get the offset each
   day starts from (one row per day, bounded by the calendar);
3. rows are joined to their day's offset and ordered only within
   (key, day), which spreads a hot key over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    tiebreak: str,
    value: str,
    out: str = "cumulative",
) -> DataFrame:
    """Add the running sum of ``value`` per ``keys`` in (``day``, ``tiebreak``) order.

    NULL values add nothing; the total is 0.0 until the first non-NULL value.
    Rows with a NULL ``day`` must be removed first.
    """
    keys = list(keys)
    day_sums = df.groupBy(*keys, day).agg(F.sum(value).alias("__day_sum"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_sums.select(
        *keys, day, F.coalesce(F.sum("__day_sum").over(before), F.lit(0.0)).alias("__offset")
    )
    within_day = Window.partitionBy(*keys, day).orderBy(tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(offsets, [*keys, day], "inner")
        .withColumn(out, F.col("__offset") + F.coalesce(F.sum(value).over(within_day), F.lit(0.0)))
        .drop("__offset")
    )


def gap_days(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    tiebreak: str,
    out: str = "gap_days",
) -> DataFrame:
    """Add the days since the previous row of the same key in (``day``, ``tiebreak``) order.

    The first row of a key gets NULL, later rows of the same day 0. Only the
    first row of each day needs the previous day, which a per-day aggregate
    gives without ordering the rows themselves.
    """
    keys = list(keys)
    days = df.groupBy(*keys, day).agg(F.min(tiebreak).alias("__first"))
    by_day = Window.partitionBy(*keys).orderBy(day)
    days = days.withColumn("__prev_day", F.lag(day).over(by_day))
    return (
        df.join(days, [*keys, day], "inner")
        .withColumn(
            out,
            F.when(F.col(tiebreak) == F.col("__first"), F.datediff(F.col(day), F.col("__prev_day"))).otherwise(
                F.lit(0)
            ),
        )
        .drop("__first", "__prev_day")
    )


def previous_value(
    df: DataFrame, keys: Sequence[str], day: str, tiebreak: str, value: str, out: str = "previous"
) -> DataFrame:
    """Add ``value`` of the previous row of the same key in (``day``, ``tiebreak``) order, NULL for the first.

    The first row of a day takes it from the last row of the key's previous day.
    """
    keys = list(keys)
    lasts = df.groupBy(*keys, day).agg(F.max_by(value, tiebreak).alias("__last"))
    earlier = F.lag("__last").over(Window.partitionBy(*keys).orderBy(day)).alias("__earlier")
    within_day = Window.partitionBy(*keys, day).orderBy(tiebreak)
    return (
        df.join(lasts.select(*keys, day, earlier), [*keys, day])
        .withColumn(out, F.when(F.row_number().over(within_day) == 1, F.col("__earlier")).otherwise(F.lag(value).over(within_day)))
        .drop("__earlier")
    )


def last_open_before(
    df: DataFrame, keys: Sequence[str], day: str, tiebreak: str, closes: str, out: str = "opened_by"
) -> DataFrame:
    """The rows where ``closes`` is true, with the ``tiebreak`` of the row each one closes.

    Going through a key's rows in (``day``, ``tiebreak``) order, a closing row
    closes the latest earlier opening row that is still open, or none (NULL).

    An opening row raises the number of open rows to a level and its closing
    row lowers it from there, as with nested brackets. On one level opening and
    closing rows therefore take turns, so a row closes the one just before it
    on its level.
    """
    level, step = "__level", "__step"
    steps = df.withColumn(step, F.when(F.col(closes), -1.0).otherwise(1.0))
    levels = running_total(steps, keys, day, tiebreak, step, level)
    levels = levels.withColumn(level, (F.col(level) + F.col(closes).cast("int")).cast("long")).drop(step)
    return previous_value(levels, [*keys, level], day, tiebreak, tiebreak, out).filter(closes).drop(level)
