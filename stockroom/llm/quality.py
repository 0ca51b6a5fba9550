"""Quality scores from compression: is a text shorter in the company of good or of bad texts?

Two zstandard dictionaries are trained, one on text labelled good and one on text
labelled bad.  A text is compressed with both, piece by piece, so that every part of a
long text counts.  The difference of the two sizes, divided by their sum, tells which
company suits the text better.  Logistic regression turns it into a probability; the
compression ratio is its second input, since endless repetition is short in any company.

The labelled sample is bounded (``sample_rows`` per class), so fitting costs the same on
any corpus.  Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .texts import fold, utf8

PIECE = 4096
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, the weights of (1, size difference, log ratio), and the score of empty texts."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float] = (0.0, 1.0, 0.0)
    empty: float = 0.5


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; too few samples to train on become the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


class _Sizes:
    """Compressed sizes of whole texts under both dictionaries, as model inputs.  An empty text has none."""

    def __init__(self, model: QualityModel):
        self.bad, self.good = _compressor(model.bad), _compressor(model.good)
        self.weights, self.empty = np.array(model.weights), model.empty

    def inputs(self, text: bytes) -> tuple[float, float, float]:
        if not text:
            return 1.0, np.nan, np.nan
        bad = good = 0
        for i in range(0, len(text), PIECE):
            piece = text[i : i + PIECE]
            bad += len(self.bad.compress(piece))
            good += len(self.good.compress(piece))
        return 1.0, (bad - good) / (bad + good), float(np.log(min(bad, good) / len(text)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x = np.array([self.inputs(t) for t in texts]).reshape(-1, 3)
        return np.where(np.isnan(x[:, 1]), self.empty, 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    z, beta = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        slope = z.T @ (weight * (y - p)) - ridge * beta
        bend = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(beta))
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta / scale


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, dictionary_bytes: int = 112 << 10) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    At most ``sample_rows`` labelled documents of each class are used, chosen by the hash
    of their id, and at most four pieces of 1 KB of each enter a dictionary.  Half of
    them train the dictionaries, the other half the weights, which count each class by
    its share among all labels.  Empty texts score the share of good ones among them, the
    share among all labels counting as one more.  Without labels of both classes every text
    scores the share of good labels, or 0.5 without any.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(totals) < 2:
        share = 0.5 if not totals else 0.999 if 1 in totals else 0.001
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0), share)
    spread = F.xxhash64("doc_id")
    sample = marked.where("label = 0").orderBy(spread, "doc_id").limit(sample_rows).unionAll(
        marked.where("label = 1").orderBy(spread, "doc_id").limit(sample_rows))
    chosen = docs.select("doc_id", F.encode("text", "UTF-8").alias("bytes")).join(F.broadcast(sample), "doc_id")
    pieces = chosen.where(spread % 2 == 0).where("octet_length(bytes) > 0").select("label", F.expr(
        "transform(sequence(0L, octet_length(bytes) - 1L, greatest(1024L, octet_length(bytes) div 4L + 1L)),"
        " i -> substring(bytes, cast(i + 1 as int), 1024))").alias("pieces")).collect()
    samples = [[bytes(p) for r in pieces if r["label"] == q for p in r["pieces"]] for q in (0, 1)]
    model = QualityModel(*(_dictionary(s, dictionary_bytes) for s in samples))

    def measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model)
        for part in parts:
            x = np.array([sizes.inputs(t) for t in utf8(part.column("bytes"))]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(x[:, 1]), pa.array(x[:, 2])], ["label", "difference", "ratio"])

    rows = np.array(chosen.where(spread % 2 != 0).select("bytes", "label").mapInArrow(
        measured, "label int, difference double, ratio double").collect(), dtype=float).reshape(-1, 3)
    good, filled = rows[:, 0], ~np.isnan(rows[:, 1])
    share = totals[1] / (totals[0] + totals[1])
    weight = len(rows) * np.where(good == 1, share / max(good.sum(), 1), (1 - share) / max((1 - good).sum(), 1))
    empty = float((share + (weight * good)[~filled].sum()) / (1 + weight[~filled].sum()))
    if len(set(good[filled])) < 2:
        return QualityModel(model.bad, model.good, (0.0, 100.0, 0.0), empty)
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:]])[filled]
    return QualityModel(model.bad, model.good, tuple(_logistic(x, good[filled], weight[filled]).tolist()), empty)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of each row; a null text scores as an empty one."""

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model)
        for part in parts:
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.scores(utf8(part.column("text"))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores ``least`` or more."""
    at = docs.columns.index("text")

    def kept(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model)
        for part in parts:
            yield part.filter(pa.array(sizes.scores(utf8(part.column(at))) >= least))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of a third of the documents are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit(docs, labels.where(fold("doc_id", 3) != 1))
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
