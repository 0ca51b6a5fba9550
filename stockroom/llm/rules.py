"""Quality rules of single texts and of the hosts they come from.

Each text is measured once: its length, symbols, repeated lines and repeated three-word
windows.  The documents that fail a rule are counted by host; too many symbols or repeated
lines count there only, and don't reject a text by themselves.  A host with few documents
says little, so its failure rate is shrunk towards all hosts by a beta prior, fitted to
the hosts' own rates.  Documents of a host that mostly fails are rejected with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table
from .texts import utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Symbols per hundred words, and repeated lines per hundred, above which a text counts against its host.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
#: A host above this shrunk failure rate is rejected whole.
MAX_HOST_RATE = 0.5
SYMBOLS = b"#*$%&|<>"
_NOT_STARTS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words within any three-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    hit = np.zeros(len(words), dtype=bool)
    for i in range(3):
        hit[i : len(again) + i] |= again
    return int(hit.sum())


def filled_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES``; characters are code points."""
    words = text.split()
    lines = filled_lines(text)
    return (len(words), len(text.translate(None, _NOT_STARTS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measured(docs: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines) of each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [*MEASURES, "n_lines"]

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = np.array([(*measure(t), len(filled_lines(t))) for t in utf8(part.column("text"))], dtype=np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), *map(pa.array, values.T)], ["doc_id", "host", *names])

    return docs.select("doc_id", "text", F.col(host).cast("string").alias("host")).mapInArrow(
        rows, f"doc_id {kind}, host string, " + ", ".join(f"{m} long" for m in names))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution that fits the hosts' failure rates, by moments.

    The spread that chance alone gives is taken off first.  Hosts that don't differ make
    for a strong prior, worth 10,000 documents at most; a single host for a weak one.
    """
    rate = F.col("failed") / F.col("docs")
    r = hosts.agg(F.count("*").alias("hosts"), F.sum("failed").alias("failed"), F.sum("docs").alias("docs"),
                  F.var_samp(rate).alias("spread"), F.avg(1 / F.col("docs")).alias("chance")).first()
    if not r["docs"]:
        return 1.0, 1.0
    mean = (r["failed"] + 0.5) / (r["docs"] + 1)
    if r["hosts"] < 2:
        return 2 * mean, 2 * (1 - mean)
    chance = mean * (1 - mean) * r["chance"]
    weight = min(10_000.0, max(2.0, mean * (1 - mean) / max(r["spread"] - chance, 1e-12) - 1))
    return mean * weight, (1 - mean) * weight


def host_verdicts(measures: DataFrame, limit: float = MAX_HOST_RATE) -> DataFrame:
    """(host, docs, failed, host_rate, host_failed); documents without a host are one host.

    A document fails here by the base rules, or by too many symbols or repeated lines.
    """
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"))
    hosts = stored(measures.groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(failed.cast("long")).alias("failed")), "hosts")
    a, b = beta_prior(hosts)
    return hosts.withColumn("host_rate", (F.col("failed") + a) / (F.col("docs") + a + b)).withColumn(
        "host_failed", F.col("host_rate") > limit)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures of each row of ``docs`` with base_failed, host_rate and kept.

    A text fails with fewer than 50 words, as null and empty ones do, or if more than half
    of its words repeat.
    """
    measures = stored(measured(docs, host).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "measures")
    verdicts = host_verdicts(measures).select(F.col("host").alias("of"), "host_rate", "host_failed")
    return measures.join(verdicts, F.col("host").eqNullSafe(F.col("of")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of each document, its source being the host."""
    return judge(read_table(spark, folder, "documents")).select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
