"""Words of a text as 64-bit hashes, for the operators that compare word sequences.

Two words are one when their hashes are equal; over a trillion different words
the chance of any confusion in one text is still far below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))



def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    n = len(hashes)
    if n < width:
        return mixed(np.full(1, n, np.uint64) + hashes @ _odd(n)) if n else hashes
    factors = _odd(width)
    total = hashes[: n - width + 1] * factors[0]
    for i in range(1, width):
        total += hashes[i : n - width + 1 + i] * factors[i]
    return mixed(total)


def _odd(n: int) -> np.ndarray:
    """The first ``n`` odd multiples of a constant: different factors for the words of a run."""
    return np.arange(1, 2 * n, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def texts_as_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""
