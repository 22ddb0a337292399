"""Grouped summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy passed to approx_percentile: the rank error is at most 1/10000 of
# the group's size, far inside a one-percent tolerance, with sketches of a
# few hundred KB per group.
PERCENTILE_ACCURACY = 10_000


def range_summary(
    df: DataFrame,
    by: str | Sequence[str],
    value: str | Column,
    names: Sequence[str] = ("MINIMO", "MAXIMO", "PROMEDIO"),
) -> DataFrame:
    """Minimum, maximum and unweighted mean of ``value`` per group.

    NULL values are skipped; a group whose values are all NULL gets NULLs.
    Plans as a partial aggregate per task and a final one after the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    lo, hi, avg = names
    return df.groupBy(*([by] if isinstance(by, str) else by)).agg(
        F.min(v).alias(lo), F.max(v).alias(hi), F.avg(v).alias(avg)
    )


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str | Column,
    probabilities: Sequence[float],
    names: Sequence[str],
    count_name: str | None = "n",
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, each one a value of the group.

    One mergeable sketch per group is built map-side and merged after the
    shuffle, so a hot group costs no more than any other. NULL values are
    skipped; ``count_name`` adds the exact number of non-NULL values.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.percentile_approx(v, list(probabilities), PERCENTILE_ACCURACY).alias("__q")]
    if count_name:
        aggs.append(F.count(v).alias(count_name))
    out = df.groupBy(*by).agg(*aggs)
    picked = [F.col("__q")[i].alias(name) for i, name in enumerate(names)]
    keep = [*by, *([count_name] if count_name else [])]
    return out.select(*[F.col(c) for c in keep], *picked)
