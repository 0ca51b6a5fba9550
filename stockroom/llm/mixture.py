"""Mix sources to target weights: fixed-length blocks, drawn into shards by index.

1. ``pack`` lays the documents of each source end to end, in the order of a hash, and cuts
   the stream into blocks of a fixed number of words.  Offsets come from sums over small
   cells of the hash range, so no source, however large, passes through one task.
2. ``draw`` fills output shards.  Each shard draws how many blocks it takes of each source
   from a multinomial over what the sources have yet to give.  Slot i of a source takes
   the block at place i of a pseudorandom permutation of the source's blocks; beyond the
   last block the next permutation begins, so no block repeats before all were taken.
3. Slots and blocks are joined by source and block index.

Everything follows from the texts, ids and seed, so reruns and lost executors give the
same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table
from .texts import batches, mix

#: Words of a block.  Short blocks keep small sources near their targets.
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Slots that a task fills, about.
TASK_SLOTS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Bits of the hash that name a cell.
_CELL_BITS = 14


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float


def share_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[Source]:
    """Targets in words: ``share`` of all words, split by weight, ``most`` times a source's size at most.

    Weights go to the sources in order of their names, null last, and repeat.  What a
    source can't take is split among the others by weight.
    """
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while open_ := [n for n in names if n not in target]:
        unit = left / sum(weight[n] for n in open_)
        full = [n for n in open_ if unit * weight[n] > most * sizes[n]]
        target |= {n: most * sizes[n] for n in full} or {n: unit * weight[n] for n in open_}
        left -= sum(target[n] for n in full)
    return [Source(n, sizes[n], float(target[n])) for n in names]


def _sized(docs: DataFrame) -> DataFrame:
    spread = F.xxhash64("doc_id", "text")
    return docs.select("doc_id", "text", "source", spread.alias("spread"),
                       F.shiftrightunsigned(spread, 64 - _CELL_BITS).alias("cell"),
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))


def cells(docs: DataFrame) -> DataFrame:
    """(source, cell, size): the words in each cell of each source."""
    return stored(_sized(docs).groupBy("source", "cell").agg(F.sum("size").alias("size")), "cells")


def source_sizes(cells: DataFrame) -> dict[str | None, int]:
    """Words by source; as many entries as there are sources."""
    return {r["source"]: r["size"] for r in cells.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def pack(docs: DataFrame, cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, cell, row, doc_id, size, block, at, words, text): the piece of each document in each block.

    ``at`` is where the piece begins in its block.  The pieces of a document make up its
    text.  One without words is a single piece without a block.
    """
    # Never null, so that the join finds its rows where the window has left them.
    of = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of")
    ends = Window.partitionBy("of").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = cells.select(of, "cell", "size").select("of", "cell", F.coalesce(F.sum("size").over(ends), F.lit(0)).alias("base"))
    before = Window.partitionBy("of", "cell").orderBy("spread", "doc_id")
    placed = _sized(docs).select("*", of).withColumns({
        "row": F.row_number().over(before),
        "inner": F.coalesce(F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}).join(
        bases.hint("merge"), ["of", "cell"]).select(
        "source", "cell", "row", "doc_id", "size", (F.col("base") + F.col("inner")).alias("offset"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in parts:
                for source, cell, row, doc, size, offset, text in zip(*(c.to_pylist() for c in part.columns)):
                    if not size:
                        yield source, cell, row, doc, size, None, None, 0, text
                        continue
                    data = text.encode()
                    inner = range((offset // block_words + 1) * block_words - offset, size, block_words)
                    places = [0] if not inner else [0, *np.fromiter((m.start() for m in _WORD.finditer(data)), np.int64, size)[inner.start :: block_words].tolist()]
                    for i, (word, start) in enumerate(zip([0, *inner], places)):
                        end = places[i + 1] if i + 1 < len(places) else len(data)
                        words = (inner[i] if i < len(inner) else size) - word
                        yield (source, cell, row, doc, size, (offset + word) // block_words, (offset + word) % block_words,
                               words, data[start:end].decode())
        yield from batches(pa.schema([
            ("source", pa.string()), ("cell", pa.int64()), ("row", pa.int32()), ("doc_id", numbers), ("size", pa.int64()),
            ("block", pa.int64()), ("at", pa.int32()), ("words", pa.int32()), ("text", pa.string())]), rows(), 1024)

    numbers = {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string())
    return placed.mapInArrow(cut, f"source string, cell long, row int, doc_id {kind}, size long, block long, at int, words int, text string")


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(n) puts each index: a Feistel network over
    the next power of four, walked until it lands in the range."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key * 4 % (1 << 64)))
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _slots(source: Source, block_words: int) -> int:
    """The number of blocks whose words come nearest to the target."""
    if not source.size:
        return 0
    rounds, rest = divmod(min(source.target, 2.0**62), source.size)
    blocks = -(-source.size // block_words)
    last = min((int(rest // block_words) + i for i in (0, 1)), key=lambda n: abs(min(n * block_words, source.size) - rest))
    return int(rounds) * blocks + min(last, blocks)


def draw(spark: SparkSession, sources: list[Source], block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """(shard, slot, source, block): which block stands where in the mix."""
    def planned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            left = np.array([_slots(s, block_words) for s in sources], dtype=np.int64)
            first, shard = np.zeros_like(left), 0
            while left.sum():
                chance = np.random.default_rng((seed, shard))
                drawn, missing = np.zeros_like(left), min(shard_blocks, int(left.sum()))
                while missing:
                    room = left - drawn
                    drawn = np.minimum(left, drawn + chance.multinomial(missing, room / room.sum()))
                    missing = min(shard_blocks, int(left.sum())) - int(drawn.sum())
                for s in np.flatnonzero(drawn):
                    yield shard, int(drawn.sum()), int(drawn[:s].sum()), int(s), int(first[s]), int(drawn[s])
                first, left, shard = first + drawn, left - drawn, shard + 1
        list(parts)
        yield from batches(pa.schema([(c, pa.int64()) for c in ("shard", "slots", "slot", "number", "first", "count")]), rows())

    def filled(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for r in part.to_pylist():
                source = sources[r["number"]]
                whole, blocks = source.size // block_words, -(-source.size // block_words)
                index = np.arange(r["first"], r["first"] + r["count"])
                rounds, place = np.divmod(index, blocks)
                # A last block that isn't full comes last in each round.
                block = np.full(len(index), whole)
                for n in np.unique(rounds):
                    here = (rounds == n) & (place < whole)
                    block[here] = permuted(place[here], whole, seed * 1_000_003 + r["number"] * 1009 + int(n))
                slot = permuted(np.arange(r["slot"], r["slot"] + r["count"]), r["slots"], seed * 1_000_003 + r["shard"] + (1 << 40))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(index), r["shard"])), pa.array(slot), pa.array([source.name] * len(index), pa.string()), pa.array(block)],
                    ["shard", "slot", "source", "block"])

    plan = spark.range(0, 1, 1, 1).mapInArrow(planned, "shard long, slots long, slot long, number long, first long, count long")
    # A plan row is small but stands for many slots, so the number of tasks follows the slots.
    tasks = 1 + sum(_slots(s, block_words) for s in sources) // TASK_SLOTS
    return plan.repartition(tasks, "shard", "number").mapInArrow(filled, "shard long, slot long, source string, block long")


def assemble(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """(shard, slot, source, words, doc_ids, text): the mix, one row for each block."""
    blocks = pieces.where("block is not null").groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "doc_id", "words", "text"))).alias("pieces")).select(
        F.col("source").alias("of"), F.col("block").alias("index"),
        F.aggregate("pieces", F.lit(0), lambda n, p: n + p["words"]).alias("words"),
        F.col("pieces.doc_id").alias("doc_ids"), F.array_join("pieces.text", "\n").alias("text"))
    return slots.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("index"))).select(
        "shard", "slot", "source", "words", "doc_ids", "text")


def taken_words(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """(source, doc_id, size, taken): the words that the mix takes of each document, repeats counted."""
    times = slots.groupBy(F.col("source").alias("of"), F.col("block").alias("index")).agg(F.count("*").alias("times"))
    return pieces.drop("text").join(
        times, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("index")), "left").groupBy(
        "source", "cell", "row", "doc_id", "size").agg(
        F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken")).drop("cell", "row")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus of ``docs`` (doc_id, text, source) as blocks; see ``assemble``.

    Sources without words and texts without words give nothing; null is a source too.
    """
    packed = cells(docs)
    return assemble(pack(docs, packed), draw(docs.sparkSession, share_targets(source_sizes(packed))))


def mixture_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    packed = cells(docs)
    sources = share_targets(source_sizes(packed))
    goals = spark.createDataFrame([(s.name, s.size, s.target) for s in sources], "of string, source_size long, target double")
    return taken_words(pack(docs, packed), draw(spark, sources)).join(
        F.broadcast(goals), F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", "taken")
