"""Headed CSV extracts read with Spark's distributed CSV scan.

Columns are bound by header name, not by position: the file is scanned as
text columns named from its header, then each declared column is looked up
by name (case-insensitively) and cast with ``try_cast``. Extra columns in a
file are ignored, and a malformed value becomes NULL instead of failing the
job.

Code page 850 is not among the charsets Spark's CSV source accepts, so such
files are scanned as ISO-8859-1, which maps every byte to the code point of
the same number, and the upper 128 characters are then translated to their
code page 850 meaning with one ``translate`` per column. No Python runs per
row and no session setting is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.functions.convert import DECIMAL_TEXT, INTEGER_TEXT

# Bytes 0x80-0xFF as ISO-8859-1 sees them, and as code page 850 defines them.
# Both strings come from Python's standard codecs.
_HIGH_BYTES = bytes(range(0x80, 0x100))
LATIN1_HIGH = _HIGH_BYTES.decode("latin-1")
CP850_HIGH = _HIGH_BYTES.decode("cp850")

# Timestamps are written with all their microseconds.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_SPARK_CHARSETS = {"utf-8", "utf8", "iso-8859-1", "latin1", "us-ascii", "utf-16", "utf-16le", "utf-16be", "utf-32"}


def decode_cp850(col: Column) -> Column:
    """Text scanned as ISO-8859-1 re-read as code page 850."""
    return F.translate(col, LATIN1_HIGH, CP850_HIGH)


def encode_cp850(col: Column) -> Column:
    """Text prepared so that writing it as ISO-8859-1 yields code page 850 bytes."""
    return F.translate(col, CP850_HIGH, LATIN1_HIGH)


def _decode_name(name: str) -> str:
    return name.encode("latin-1").decode("cp850")


def read_csv(
    spark: SparkSession,
    path: str | Iterable[str],
    schema: T.StructType | None = None,
    multiline: bool = False,
    encoding: str = "UTF-8",
    null_tokens: Iterable[str] = (),
    infer: bool = False,
) -> DataFrame:
    """Read headed CSV file(s), binding ``schema`` columns by header name.

    ``multiline`` keeps line breaks inside quoted fields; such files cannot be
    split, so give a folder of several files to read them in parallel.
    ``null_tokens`` lists extra texts that mean NULL; an empty unquoted field
    is always NULL. Without ``schema`` every column is returned as text, or,
    with ``infer``, as :func:`infer_numbers` types it.
    """
    enc = encoding.lower()
    cp850 = enc in {"cp850", "ibm850", "850"}
    if not cp850 and enc not in _SPARK_CHARSETS:
        raise ValueError(f"unsupported encoding {encoding!r}")
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("encoding", "ISO-8859-1" if cp850 else encoding)
    )
    raw = reader.csv(path if isinstance(path, str) else list(path))
    tokens = list(null_tokens)

    def text(name: str) -> Column:
        c = F.col(f"`{name}`")
        if cp850:
            c = decode_cp850(c)
        if tokens:
            c = F.when(~c.isin(*tokens), c)
        return c

    header = {(_decode_name(n) if cp850 else n): n for n in raw.columns}
    if schema is None:
        texts = raw.select(*[text(raw_name).alias(name) for name, raw_name in header.items()])
        return infer_numbers(texts) if infer else texts
    by_lower = {name.lower(): raw_name for name, raw_name in header.items()}
    cols = []
    for field in schema.fields:
        raw_name = by_lower.get(field.name.lower())
        if raw_name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(text(raw_name).alias(field.name))
        else:
            cols.append(F.trim(text(raw_name)).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def infer_numbers(df: DataFrame) -> DataFrame:
    """Text columns as bigint where every value is a whole number, as double where every value is a number.

    NULLs do not count, so gaps do not change a column's type. Dates, columns
    without values and everything else stay text. Reads ``df`` once more.
    """
    values = {name: F.trim(F.col(f"`{name}`")) for name in df.columns}
    fits = df.agg(*[
        F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull())).alias(f"{i} {kind}")
        for i, value in enumerate(values.values())
        for kind, pattern in (("bigint", INTEGER_TEXT), ("double", DECIMAL_TEXT))
    ]).first().asDict()
    kinds = [next((k for k in ("bigint", "double") if fits[f"{i} {k}"]), None) for i in range(len(values))]
    return df.select(*[
        (value.try_cast(kind) if kind else F.col(f"`{name}`")).alias(name)
        for (name, value), kind in zip(values.items(), kinds, strict=True)
    ])


# Fields that mean NULL in files without a declared schema, compared with the whole field.
NULL_WORDS = (
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

INFINITY_TEXT = r"^[+-]?Infinity\z"


def _type_checks(df: DataFrame) -> dict[str, Column]:
    """The aggregates that tell the types of text columns, by name: whether all values fit a type, and the number of NULLs."""
    checks = {}
    for i, name in enumerate(df.columns):
        value = F.col(f"`{name}`")
        number = F.trim(value)
        fits = {
            "boolean": F.lower(value).isin("true", "false"),
            "bigint": number.rlike(INTEGER_TEXT) & number.try_cast("bigint").isNotNull(),
            "double": number.rlike(DECIMAL_TEXT) | number.rlike(INFINITY_TEXT),
        }
        checks |= {f"{i} {kind}": F.coalesce(F.bool_and(F.when(value.isNotNull(), fit)), F.lit(True)) for kind, fit in fits.items()}
        checks[f"{i} nulls"] = F.count_if(value.isNull())
    return {key: check.alias(key) for key, check in checks.items()}


def column_types(df: DataFrame, found: Mapping[str, bool | int] | None = None) -> list[tuple[str, str, int]]:
    """Name, type and number of NULLs of each text column, from one pass over all its values.

    The type is the first that fits every value: boolean, bigint, double,
    string. Numbers may have outer spaces; a column of NULLs is double. No pass
    is made when ``found`` holds the results of the checks.
    """
    if found is None:
        found = df.agg(*_type_checks(df).values()).first().asDict()
    out = []
    for i, name in enumerate(df.columns):
        fitting = [kind for kind in ("boolean", "bigint", "double") if found[f"{i} {kind}"]]
        empty = len(fitting) == 3
        out.append((name, "double" if empty else fitting[0] if fitting else "string", found[f"{i} nulls"]))
    return out


def apply_types(df: DataFrame, types: Iterable[tuple[str, str, int]]) -> DataFrame:
    """Text columns cast to the types that :func:`column_types` found."""
    return df.select(*[
        (F.col(f"`{name}`") if kind == "string" else F.trim(F.col(f"`{name}`")).try_cast(kind)).alias(name) for name, kind, _ in types
    ])


FIRST_ROWS = 1000


def write_typed(df: DataFrame, path: str) -> list[tuple[str, str, int]]:
    """Replace the Parquet table at ``path`` with the text columns of ``df``, typed as :func:`column_types` says; returns the types.

    The table is written with the types that fit the first rows, and all values
    are checked on the way, so that ``df`` is read once. Types that the first
    rows rule out need no further check. Only when a later value does not fit
    is ``df`` read and written again, with the types that fit them all.
    """
    checks = _type_checks(df)
    first = df.sparkSession.createDataFrame(df.take(FIRST_ROWS), df.schema).agg(*checks.values()).first().asDict()
    seen = Observation()
    checked = df.observe(seen, *[check for key, check in checks.items() if first[key] is not False])
    expected = column_types(df, first)
    apply_types(checked, expected).write.mode("overwrite").parquet(path)
    types = column_types(df, first | seen.get)
    if [kind for _, kind, _ in types] != [kind for _, kind, _ in expected]:
        apply_types(df, types).write.mode("overwrite").parquet(path)
    return types


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", single_file: bool = False, rows_per_file: int = 0) -> str:
    """Write headed CSV that :func:`read_csv` reads back to the same rows.

    Text with commas, quotes or line breaks is quoted with inner quotes
    doubled; NULL is an empty unquoted field. ``encoding='cp850'`` writes
    code page 850 bytes (characters outside it are not representable). With
    ``rows_per_file`` no file has more rows, so that files with line breaks in
    their fields, which cannot be split, are still read in parallel.
    """
    cp850 = encoding.lower() in {"cp850", "ibm850", "850"}
    out = df
    if cp850:
        out = df.select(
            *[
                (encode_cp850(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`"))
                .alias(f.name.encode("cp850").decode("latin-1"))
                for f in df.schema.fields
            ]
        )
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "ISO-8859-1" if cp850 else encoding)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
