"""White-space separated words of many texts as 64-bit hashes, computed on whole buffers.

Word positions never reach Python one by one: a running polynomial over the
bytes of a buffer gives the hash of any span as a difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def chunks(texts: Iterable[bytes | None], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Runs of consecutive texts of about ``size`` bytes; a null text becomes an empty one."""
    part, held = [], 0
    for text in texts:
        part.append(text or b"")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin, with the end as last entry."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    powers, inverses = _powers(max(19, len(data).bit_length()))
    blank = _SPACE[data]
    before = np.concatenate(([True], blank[:-1]))
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(blank & ~before)
    sums = np.cumsum(_BYTES[data] * powers[: len(data)])
    spans = sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return mix(spans * inverses[starts]), np.searchsorted(starts, text_starts)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of one shorter run if there are fewer words, of none if there are none."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mix(out)
