"""Runs Arrow functions over rows of any length without large batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow``, in batches of about ``BATCH_BYTES`` or of one longer row.

    Spark otherwise cuts batches by their number of rows alone, so long texts
    would make them large. The limit is a session setting and stays in force.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)
