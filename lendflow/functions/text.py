"""Text clean-up expressions for the lending extracts.

Every function takes and returns a ``Column`` built only from Spark built-ins,
so it stays inside whole-stage code generation. NULL input gives NULL output
unless a docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.columns import as_column

# The ten acute vowels the curated layer folds, and their plain forms. Only
# these change: ñ, ü, grave accents and combining marks are kept as they are.
ACUTE_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"

# Words damaged by a lost byte (U+FFFD) in the bank list, with their repair,
# applied in this order and case-sensitively. Any other U+FFFD stays.
WORD_REPAIRS = (
    ("BAJ�O", "BAJÍO"),
    ("VALU�", "VALUÉ"),
    ("�NICA", "ÚNICA"),
    ("CONSULTOR�A", "CONSULTORÍA"),
)

# Honorifics removed from the front of a person's name. The first
# space-delimited token must equal one of these exactly.
TITLES = ("Ing.", "Dr.", "Sr(a).", "Lic.", "Mtro.")

SINGLE_QUOTE = "'"
BRACKETS = "[]"
LINE_FEED = "\n"


def strip_chars(col, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``; nothing replaces them."""
    return F.translate(as_column(col), chars, "")


def fold_accents(col) -> Column:
    """Map the ten acute vowels to plain vowels and leave every other character."""
    return F.translate(as_column(col), ACUTE_VOWELS, PLAIN_VOWELS)


def repair_words(col, repairs=WORD_REPAIRS) -> Column:
    """Replace damaged substrings with their repaired spelling, in order."""
    out = as_column(col)
    for damaged, repaired in repairs:
        out = F.replace(out, F.lit(damaged), F.lit(repaired))
    return out


def strip_honorific(col, titles=TITLES) -> Column:
    """Remove one leading title and the single space after it.

    Only when the first space-delimited token is exactly one of ``titles``:
    ``'Dr. Ana'`` gives ``'Ana'``, ``'Dr.'`` gives ``''``, ``'Dr.  Ana'`` gives
    ``' Ana'``; ``'Dra. Ana'`` and ``' Dr. Ana'`` stay as they are.
    """
    c = as_column(col)
    first = F.substring_index(c, " ", 1)
    rest = F.substring(c, F.length(first) + 2, F.lit(2147483647))
    return F.when(first.isin(*titles), rest).otherwise(c)


def last_segment(col, sep: str = ",") -> Column:
    """Text after the last ``sep`` with outer U+0020 spaces trimmed.

    With no separator the whole text is returned (trimmed); NULL stays NULL.
    """
    return F.trim(F.substring_index(as_column(col), sep, -1))


def drop_last_segment(col, sep: str = ",") -> Column:
    """Text before the last ``sep``; ``''`` when there is none or the input is NULL."""
    c = as_column(col)
    tail = F.substring_index(c, sep, -1)
    head = F.substring(c, F.lit(1), F.length(c) - F.length(tail) - F.lit(len(sep)))
    return F.coalesce(F.when(c.contains(sep), head), F.lit(""))


def normalize_product(col) -> Column:
    """Product grouping key: accents folded, outer spaces trimmed, lower case.

    ``'BÁSICO'``, ``' básico'`` and ``'Básico'`` all give ``'basico'``.
    """
    return F.lower(F.trim(fold_accents(col)))


def person_key(col) -> Column:
    """Key that matches an applicant's free-text name with a borrower's name.

    Accents folded, one title removed, outer spaces trimmed, lower-cased. An
    empty key becomes NULL so that it never matches.
    """
    key = F.lower(F.trim(strip_honorific(fold_accents(col))))
    return F.when(key != F.lit(""), key)


def email_domain(col) -> Column:
    """Lower-cased, trimmed text after the last ``@``; NULL when there is none."""
    c = as_column(col)
    domain = F.lower(F.trim(F.substring_index(c, "@", -1)))
    return F.when(c.contains("@") & (domain != F.lit("")), domain)
