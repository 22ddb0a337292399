"""Readers and writers: CSV extracts, Parquet layers and CSV samples."""

from lendflow.sources.csv import decode_cp850, encode_cp850, read_csv, write_csv
from lendflow.sources.parquet import (
    cut_lineage,
    limit_rows,
    new_workspace,
    publish,
    read_raw,
    read_sample,
    read_table,
    shared_dir,
    write_sample,
    write_table,
)

__all__ = [
    "cut_lineage",
    "decode_cp850",
    "encode_cp850",
    "limit_rows",
    "new_workspace",
    "publish",
    "read_csv",
    "read_raw",
    "read_sample",
    "read_table",
    "shared_dir",
    "write_csv",
    "write_sample",
    "write_table",
]
