"""Keyed tokens that stand for values in released data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.columns import as_column

SHA256_BLOCK = 64


def keyed_token(col, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret`` as lower-case hex; NULL stays NULL.

    Equal texts have equal tokens, and without the secret no token can be
    computed from a guessed text. Computed by Spark's own ``sha2``. The key is a
    literal of the query plan: where others can read plans or event logs, hide
    binary literals with ``spark.sql.redaction.string.regex``.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > SHA256_BLOCK else key).ljust(SHA256_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(as_column(col), "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
