"""Column-set helpers: renaming and applying one expression to many columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def uppercase_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Upper-case column names, keeping their order, in one projection."""
    wanted = set(df.columns if cols is None else cols)
    return df.select(*[F.col(f"`{c}`").alias(c.upper() if c in wanted else c) for c in df.columns])


def map_columns(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Replace each listed column with ``fn(column)``, in place and in one projection."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in cols})
