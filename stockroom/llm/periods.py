"""Passages that repeat with a fixed period, as stuck generators and broken exports leave them.

A run is a stretch of at least 12 words that consists of two or more turns of one period and
that no neighbouring word carries on.  Every word of a run occurs twice in it.  So words that
occur once in a text split it, words that occur once in a piece split that in turn, and so on
until nothing changes.  Little of an ordinary text is left then.  What is left is compared
with itself at each lag.

Comparing takes few steps as well: a run with period q covers some multiple of q, so only
words at multiples of q are compared first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import utf8

#: Fewest words of a run.
MIN_WORDS = 12

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_FOUND = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (start, end) of ``words`` that may hold runs: each has 12 words or more, and each of
    its words twice or more."""
    stable, waiting = [], [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < MIN_WORDS:
            continue
        _, where, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[where] < 2) + start
        if not len(rare):
            stable.append((start, end))
            continue
        edges = np.concatenate(([start - 1], rare, [end]))
        wide = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        waiting.extend(zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist()))
    return stable


def _reach(equal: np.ndarray) -> int:
    """How many leading values are true."""
    return len(equal) if equal.all() else int(equal.argmin())


def _agreeing(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The longest stretch (start, end) around ``at`` in which words equal those ``lag`` later."""
    last, start, end, step = len(words) - lag, at, at, 16
    while end < last and (n := _reach(words[end : (stop := min(last, end + step))] == words[end + lag : stop + lag])):
        whole, end, step = n == stop - end, end + n, 2 * step
        if not whole:
            break
    step = 16
    while start and (n := _reach((words[(stop := max(0, start - step)) : start] == words[stop + lag : start + lag])[::-1])):
        whole, start, step = n == start - stop, start - n, 2 * step
        if not whole:
            break
    return start, end


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment."""
    runs, wide = [], []
    for lag in range(1, len(words) // 2 + 1):
        hits = np.flatnonzero(words[:-lag:lag] == words[lag::lag]) * lag
        wide = [r for r in wide if r[1] >= 2 * lag] if len(hits) else wide
        i = 0
        while i < len(hits):
            at = int(hits[i])
            # Where a shorter period holds, its multiples do too.
            known = next((r for r in wide if lag % r[2] == 0 and r[0] <= at and at + lag < r[0] + r[1]), None)
            start, end = (known[0], known[0] + known[1] - lag) if known else _agreeing(words, lag, at)
            length = end - start + lag
            if not known and length >= max(MIN_WORDS, 2 * lag):
                runs.append((start, length, lag))
                wide.append(runs[-1])
            i = int(np.searchsorted(hits, max(end, at + 1)))
    return runs


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text, by start and period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    return sorted((start + s, n, q) for start, end in surviving_segments(ids) for s, n, q in segment_runs(ids[start:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without what runs repeat after their first period."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0))


def _found(texts: pa.Array) -> pa.Array:
    out = []
    for text in utf8(texts):
        words = text.split()
        runs = periodic_runs(words)
        out.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": collapse(words, runs).decode()})
    return pa.array(out, _FOUND)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``runs`` of each text and its ``collapsed`` form, in place of columns of those names.

    Words are what ASCII whitespace parts, compared byte by byte.  A null or empty text has no
    runs and collapses to an empty one.  Each row is judged by itself, so repeated rows and
    missing ids make no difference.
    """
    found = F.arrow_udf(_found, f"struct<runs: {_RUNS}, collapsed: string>")
    return docs.withColumn("_found", found("text")).withColumns(
        {"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the shortest period.
    """
    # The least negated length comes first, then the least start and period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return with_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.n")).alias("length"),
        F.col("longest.period").alias("period"), F.floor(-1000 * F.col("longest.n") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
