"""Type conversions that turn malformed values into NULL instead of failing.

They behave the same whether or not the session runs in ANSI mode: ``try_cast``
never raises, and the regular-expression guards make the accepted text forms
explicit instead of depending on the cast's leniency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.columns import as_column
from lendflow.functions.text import BRACKETS, strip_chars

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_FLOAT_TEXT = r"^(NaN|[+-]?Infinity)\z"


def coerce(col, to: str) -> Column:
    """Cast to ``to`` ('int', 'bigint', 'float', 'double', ...); failures give NULL.

    Numbers outside the target range, NaN to an integer, and unparsable text
    all become NULL; doubles are truncated toward zero when narrowed to int.
    """
    return as_column(col).try_cast(to)


def to_int(col) -> Column:
    """Numeric value as 32-bit int; out of range or NaN gives NULL, fractions truncate."""
    return coerce(col, "int")


def parse_int(col) -> Column:
    """Text as a 32-bit int when, without outer spaces, it is an optionally signed integer."""
    text = F.trim(as_column(col))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_date(col) -> Column:
    """Text as a date only when it is exactly ``yyyy-MM-dd`` naming a real day.

    The pattern guard fixes the shape, so the plain cast (much cheaper than a
    formatter) only has to reject impossible days such as ``2019-02-29``.
    """
    text = as_column(col)
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def parse_float(col) -> Column:
    """Text as a 32-bit float when, without outer spaces, it is a decimal number,
    ``NaN`` or ``Infinity``; anything else, the empty string included, is NULL."""
    text = F.trim(as_column(col))
    return F.when(text.rlike(DECIMAL_TEXT) | text.rlike(SPECIAL_FLOAT_TEXT), text.try_cast("float"))


def parse_loan_id(col) -> Column:
    """Loan id from a bracketed reference such as ``'[460]'``; ``'[]'`` and ``'[1, 2]'`` give NULL."""
    return parse_int(strip_chars(col, BRACKETS))


def month_text(date_col) -> Column:
    """A date or timestamp as its ``yyyy-MM`` month."""
    return F.date_format(as_column(date_col), "yyyy-MM")
