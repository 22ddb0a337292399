"""Token ids of whole texts, encoded word by word with a cache per Python worker.

The word-level vocabulary never merges across white space, so the ids of a
text are the ids of its white-space separated chunks in order. Encoding each
distinct chunk once costs a small part of encoding every text from scratch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORD_VOCABULARY = "word_bpe_49k.json"
CACHED_CHUNKS = 500_000
COPIED_TEXTS = 256

# A chunk that ends in plain punctuation after a letter: both parts are encoded on their own.
_TRAILING = re.compile(rb"(.*[A-Za-z])([.,;:!?*$%&#|]+)", re.DOTALL)


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the word-level file in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class ChunkEncoder(dict):
    """Maps a white-space free UTF-8 chunk to its ids as little-endian 32-bit integers.

    At most ``2 * CACHED_CHUNKS`` chunks are remembered: a full cache becomes
    the old generation, and chunks still in use move back from it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.old: dict[bytes, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.old.get(chunk)
        if ids is None:
            ids = self._encode(chunk)
        if len(self) >= CACHED_CHUNKS:
            self.old = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def _encode(self, chunk: bytes) -> bytes:
        if parts := _TRAILING.fullmatch(chunk):
            return self[parts[1]] + self[parts[2]]
        if chunk.isalpha():  # letters of ASCII only: a single word, which the model takes as it is
            return np.array([t.id for t in self.model.tokenize(chunk.decode())], "<u4").tobytes() if chunk.islower() else self[chunk.lower()]
        ids = self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def text(self, text: bytes | None) -> bytes:
        """Ids of a whole text as bytes; a null text has none."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return ChunkEncoder(path)


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column as UTF-8 bytes, a few hundred at a time so that a batch is not held twice."""
    texts = column.cast(pa.binary())
    for at in range(0, len(texts), COPIED_TEXTS):
        yield from texts.slice(at, COPIED_TEXTS).to_pylist()
