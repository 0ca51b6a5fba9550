"""Fingerprints of texts that stay alike when a text is edited: context-triggered piecewise hashing.

A rolling hash over seven bytes ends a chunk wherever its low bits are all ones, so
boundaries depend on the text around them alone and move along with it.  How many bits
count sets the mean length of the chunks, the block size: the least power of two that makes 64
chunks or fewer.  Chunks are a quarter of it at least and four times as long at most, so
monotonous texts have as many as others.  Each chunk adds two characters to the signature, and a
second signature has the chunks of twice the block size.  So texts whose block sizes differ by a
factor of two at most can be compared: the likeness is one less the share of chunks that have to
be inserted or deleted to turn one signature into the other.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .texts import mix, utf8

WINDOW = 7
#: Mean number of chunks at most, and the smallest block size.
CHUNKS, LEAST_SIZE = 64, 2
_BLOCK = 1 << 20
_SYMBOLS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_PAIRS = [a + b for a in _SYMBOLS for b in _SYMBOLS]
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _rolling(data: np.ndarray) -> np.ndarray:
    """The hash of the seven bytes up to each byte but the first six."""
    values, n = _BYTE_VALUES[data], len(data) - WINDOW + 1
    sums = values[:n].copy()
    for i in range(1, WINDOW):
        sums *= np.uint32(0x9E3779B1)
        sums += values[i : i + n]
    return sums ^ (sums >> np.uint32(15))


def _cuts(marks: list[int], last: int, end: int, size: int) -> list[int]:
    """The ends of the chunks after ``last`` that are settled once the text is read up to ``end``."""
    cuts, least, most = [], size // 4 or 1, 4 * size
    while True:
        i = bisect_left(marks, last + least)
        if i < len(marks) and marks[i] <= last + most:
            last = marks[i]
        elif last + most <= end:
            last += most
        else:
            return cuts
        cuts.append(last)


def fingerprint(text: bytes) -> str:
    """``block size:signature:signature at twice the size``.  Texts are read in blocks."""
    size = LEAST_SIZE
    while len(text) > CHUNKS * size:
        size *= 2
    data, edges = np.frombuffer(text, dtype=np.uint8), {size: [0], 2 * size: [0]}
    for start in range(0, len(text), _BLOCK):
        part = data[max(0, start - WINDOW + 1) : start + _BLOCK]
        if start == 0:
            part = np.concatenate((np.zeros(WINDOW - 1, dtype=np.uint8), part))
        sums = _rolling(part)
        for each, ends in edges.items():
            marks = (np.flatnonzero(sums & np.uint32(each - 1) == each - 1) + (start + 1)).tolist()
            ends += _cuts(marks, ends[-1], start + len(sums), each)
    signatures = []
    for ends in edges.values():
        if ends[-1] < len(text):
            ends.append(len(text))
        signatures.append("".join([_PAIRS[crc32(text[a:b]) >> 20] for a, b in zip(ends, ends[1:])]))
    return ":".join([str(size), *signatures])


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, all of one row of its table at a time as bits."""
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def likeness(a: str | None, b: str | None) -> float | None:
    """How alike two fingerprints are, from 0 to 1.

    Equal ones give 1, incompatible block sizes 0, and a missing one null."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    ratio = int(size_a) / int(size_b)
    if ratio not in (0.5, 1, 2):
        return 0.0
    x, y = of_a[ratio == 0.5], of_b[ratio == 2]
    x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (x, y))
    return 2 * _common(x, y) / (len(x) + len(y)) if x and y else 0.0


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column; that of a null text is that of an empty one."""
    return F.arrow_udf(lambda texts: pa.array([fingerprint(t) for t in utf8(texts)], pa.string()), "string")(text)


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """How alike the fingerprints in two columns are."""
    return F.arrow_udf(lambda a, b: pa.array(map(likeness, a.to_pylist(), b.to_pylist()), pa.float64()), "double")(a, b)
