"""Score texts by a subword lattice: the probability of a text over all its segmentations.

The pieces are those of an existing tokenizer; their probabilities come from how often it
uses them in the training words.  Pieces never span words, so the probability of a text is
the product over its words, and each distinct word's lattice is summed only once, however
often it occurs.  A word model with add-one smoothing is returned beside it as a base.

Word values reach the documents in two ways.  Words that make up more than a millionth of
all training words are at most a million, whatever the corpus; they are sent to all tasks.
All others are joined by word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table
from .texts import batches, fold, utf8

FREQUENT = 1_000_000
#: Distinct words that a task holds before it hands its counts on.
HELD_WORDS = 300_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count): how often each word of ``docs`` (text, training) occurs in training texts.

    Words of other texts are there too, with a count of 0.
    """
    schema = pa.schema([("word", pa.binary()), ("count", pa.int64())])

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in parts:
            for text, training in zip(utf8(part.column("text")), part.column("training").to_pylist()):
                words = _words(text)
                counts.update(words if training else dict.fromkeys(words, 0))
                if len(counts) > HELD_WORDS:
                    yield from batches(schema, iter(counts.items()), 50_000)
                    counts.clear()
        yield from batches(schema, iter(counts.items()), 50_000)

    return docs.select("text", "training").mapInArrow(counted, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


class Lattice:
    """Log probabilities of pieces, and of words as the sum over all their segmentations."""

    def __init__(self, pieces: dict[str, float]):
        #: The pieces by their characters; "" has the value of the piece that ends there.
        self.tree: dict = {}
        for piece, value in pieces.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = value
        self.bytes = [pieces.get(f"<0x{b:02X}>", -20.0) for b in range(256)]

    def word(self, word: str) -> float:
        """Forward recursion in log space; characters without a piece are spelt in bytes."""
        text = "▁" + word
        forward = [0.0] + [-math.inf] * len(text)
        for start in range(len(text)):
            before = forward[start]
            node = self.tree.get(text[start])
            if node is None or "" not in node:
                spelt = before + sum(self.bytes[b] for b in text[start].encode())
                forward[start + 1] = _add(forward[start + 1], spelt)
            end = start + 1
            while node is not None:
                if "" in node:
                    forward[end] = _add(forward[end], before + node[""])
                node = node.get(text[end]) if end < len(text) else None
                end += 1
        return forward[-1]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    if a < b:
        a, b = b, a
    return a + math.log1p(math.exp(b - a))


def piece_model(counts: DataFrame, tokenizer: str, texts: int) -> tuple[dict[str, float], float]:
    """Log probabilities of the tokenizer's pieces, and of the end of a text, from training words.

    ``tokenizer`` is the path of a SentencePiece model, read by the driver only.
    """
    import sentencepiece

    with open(tokenizer, "rb") as file:
        model = file.read()

    def used(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(encoder.vocab_size())
        for part in parts:
            words = [w.decode() for w in part.column("word").to_pylist()]
            ids = encoder.encode(words, num_threads=1)
            times = np.repeat(part.column("count").to_numpy(), [len(i) for i in ids])
            total += np.bincount(np.concatenate([np.array(i, dtype=np.int64) for i in ids] or [[]]).astype(np.int64), times, len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "times"])

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = encoder.vocab_size()
    times = np.ones(size)
    for r in counts.where("count > 0").mapInArrow(used, "piece long, times double").groupBy("piece").agg(F.sum("times").alias("times")).collect():
        times[r["piece"]] += r["times"]
    total = times.sum() + texts + 1
    usable = [i for i in range(size) if not (encoder.is_control(i) or encoder.is_unknown(i))]
    return {encoder.id_to_piece(i): math.log(times[i] / total) for i in usable}, math.log((texts + 1) / total)


def score(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text, training) as (doc_id, training, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the words, A-Z in lower case, and one end of the text; a null or empty text
    is just its end.  Scores are log10 probabilities of the whole text.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(docs), "counts")
    texts = docs.where("training").count()
    r = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.when(F.col("count") > 0, 1)).alias("v")).first()
    total = r["n"] + texts
    distinct = r["v"] + int(texts > 0)
    unseen = math.log10(total + distinct + 1)
    pieces, end = piece_model(counts, tokenizer, texts)

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for part in parts:
            values = [lattice.word(w.decode()) / math.log(10) for w in part.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.float64())], ["word", "count", "value"])

    words = stored(counts.mapInArrow(weighed, "word binary, count long, value double"), "words")
    frequent = words.where(F.col("count") * FREQUENT > r["n"]).toPandas()
    shared = spark.sparkContext.broadcast((
        frequent["word"].map(bytes).tolist(), frequent["count"].to_numpy(dtype=float), frequent["value"].to_numpy(dtype=float)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string())
    schema = pa.schema([("row", pa.int64()), ("doc_id", numbers), ("training", pa.bool_()), ("token", pa.binary()), ("times", pa.int64()),
                        ("known", pa.int64()), ("base", pa.float64()), ("sum", pa.float64())])
    last = math.log10(texts + 1) - unseen, end / math.log(10)

    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, count, value = shared.value
        index = dict(zip(names, range(len(names))))
        base = np.log10(count + 1) - unseen

        def rows() -> Iterator[tuple]:
            row = TaskContext.get().partitionId() << 36
            for part in parts:
                for doc, text, training in zip(part.column("doc_id").to_pylist(), utf8(part.column("text")), part.column("training").to_pylist()):
                    words = _words(text)
                    at = np.fromiter(map(index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                    held = at[at >= 0]
                    # No word has a space, so this row joins with none and has a key of its own.
                    yield (row, doc, training, b" %d" % row, len(held) + 1, len(held) + (texts > 0),
                           float(base[held].sum()) + last[0], float(value[held].sum()) + last[1])
                    for word, times in Counter(words[i] for i in np.flatnonzero(at < 0)).items():
                        yield row, None, None, word, times, None, None, None
                    row += 1
        yield from batches(schema, rows(), 20_000)

    parts = docs.select("doc_id", "text", "training").mapInArrow(
        summed, f"row long, doc_id {kind}, training boolean, token binary, times long, known long, base double, sum double")
    times = F.col("times")
    return parts.join(words, F.col("token") == F.col("word"), "left").select(
        "row", "doc_id", "training", "times",
        F.coalesce("known", F.when(F.col("count") > 0, times).otherwise(0)).alias("known"),
        F.coalesce("base", times * (F.log10(F.col("count") + 1) - unseen)).alias("base"),
        F.coalesce("sum", times * F.col("value")).alias("sum")).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("training").alias("training"), F.sum("times").alias("n_tokens"),
        F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("sum").alias("score")).select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Score every document; a seventh of them is held out from learning.

    ``tokenizer`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return score(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
