"""Column expressions: text clean-up, strict type conversion and column-set helpers."""

from lendflow.functions.columns import as_column, map_columns, uppercase_columns
from lendflow.functions.convert import (
    coerce,
    month_text,
    parse_date,
    parse_float,
    parse_int,
    parse_loan_id,
    to_int,
)
from lendflow.functions.text import (
    drop_last_segment,
    email_domain,
    fold_accents,
    last_segment,
    normalize_product,
    person_key,
    repair_words,
    strip_chars,
    strip_honorific,
)

__all__ = [
    "as_column",
    "coerce",
    "drop_last_segment",
    "email_domain",
    "fold_accents",
    "last_segment",
    "map_columns",
    "month_text",
    "normalize_product",
    "parse_date",
    "parse_float",
    "parse_int",
    "parse_loan_id",
    "person_key",
    "repair_words",
    "strip_chars",
    "strip_honorific",
    "to_int",
    "uppercase_columns",
]
