"""Helpers shared by the text operators: reading texts as bytes, words and word shingles.

Texts cross into Python as UTF-8 bytes in Arrow batches.  Bytes keep non-ASCII letters
whole in every function here, as their bytes never equal an ASCII separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of words in lower case: ASCII letters and digits, and all of other scripts.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SHINGLE_BLOCK = 1 << 16


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null is an empty text."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % folds


_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; at least n of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * _power(_BASE, len(joined))[: len(joined)], out=sums[1:])
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    return mix((sums[last] - sums[first]) * _power(_BASE_INVERSE, len(joined))[first])


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    A text of fewer words is one shingle; a text without words has none.  Words are
    hashed in blocks, so memory follows the block and not the text.
    """
    if not words:
        return np.empty(0, dtype=np.uint64)
    size = min(size, len(words))
    return np.unique(np.concatenate([
        _hashes(words[i : i + _SHINGLE_BLOCK + size - 1], size)
        for i in range(0, len(words) - size + 1, _SHINGLE_BLOCK)
    ]))


def batches(schema: pa.Schema, rows: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows at most."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(schema, held)
            held = []
    if held:
        yield _batch(schema, held)


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
