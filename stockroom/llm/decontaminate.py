"""Find and remove passages of test items in documents, by a suffix automaton.

The automaton of all test items knows every run of words that occurs in any of them.  A
document's words are streamed through it; after each word it tells how many of the last
words occur together in some item.  Ten or more are a hit, as is the whole of an item
with fewer words.  Words that no item has end a match, so only stretches of known words
are streamed at all.

Test items are few next to documents.  Their automaton is built once, in compact arrays,
and sent to all tasks, so the documents are read in one pass.  It covers ``BLOCK_BYTES`` of
item texts at most; a benchmark beyond that takes another pass for each such block, and
never more memory.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table
from .texts import plain_words, utf8

WINDOW = 10
BLOCK_BYTES = 12 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


class ItemAutomaton:
    """A generalised suffix automaton over the words of (item id, text) pairs.

    States are places in arrays.  Most have a single move, kept in ``word`` and ``target``;
    further moves of the others are in ``more``.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.word, self.target = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}
        self.words: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        texts = [array("i", [self.words.setdefault(w, len(self.words)) for w in plain_words(text)]) for _, text in items]
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)
        self.shortest = min((min(window, len(t)) for t in texts if t), default=window)
        #: An item for the state of each window, and the others that share it.
        self.owner = array("i", [-1]) * len(self.link)
        self.sharers: dict[int, set[int]] = {}
        #: Items shorter than a window, with their length, by state.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for _, state, matched in self._stream(text):
                if matched >= window:
                    whole = self._cut(state, window)
                    if self.owner[whole] < 0:
                        self.owner[whole] = item
                    elif self.owner[whole] != item:
                        self.sharers.setdefault(whole, set()).add(item)
            if 0 < len(text) < window:
                self.short.setdefault(self._cut(state, len(text)), []).append((len(text), item))

    def _move(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or -1."""
        if self.word[state] == word:
            return self.target[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _set_move(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.more.setdefault(state, {})[word] = target

    def _state(self, length: int, link: int, word: int = -1, target: int = -1) -> int:
        self.length.append(length)
        self.link.append(link)
        self.word.append(word)
        self.target.append(target)
        return len(self.link) - 1

    def _split(self, state: int, via: int, word: int) -> int:
        """Give the shorter runs of ``state`` that are reached from ``via`` a state of their own."""
        copy = self._state(self.length[via] + 1, self.link[state], self.word[state], self.target[state])
        if state in self.more:
            self.more[copy] = dict(self.more[state])
        self.link[state] = copy
        while via >= 0 and self._move(via, word) == state:
            self._set_move(via, word, copy)
            via = self.link[via]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self._move(last, word)
        if known >= 0:
            return known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        new = self._state(self.length[last] + 1, 0)
        while last >= 0 and (known := self._move(last, word)) < 0:
            self._set_move(last, word, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        return new

    def _cut(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what led to ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _stream(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest matching length) after each word."""
        state = matched = 0
        for at, word in enumerate(words):
            while (found := self._move(state, word)) < 0 and state:
                state = self.link[state]
                matched = self.length[state]
            if found >= 0:
                state, matched = found, matched + 1
            yield at, state, matched

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans (start, end) in words, unmerged, and the items with a window in the text."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        ends = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
        spans, items = [], set()
        for run in np.flatnonzero(np.diff(ends) > self.shortest):
            first = int(ends[run]) + 1
            for at, state, matched in self._stream(ids[first : ends[run + 1]].tolist()):
                if matched >= self.window:
                    spans.append((first + at + 1 - matched, first + at + 1))
                    whole = self._cut(state, self.window)
                    items.add(self.owner[whole])
                    items.update(self.sharers.get(whole, ()))
                if self.short:
                    while state > 0:
                        for length, item in self.short.get(state, ()):
                            if length <= matched:
                                spans.append((first + at + 1 - length, first + at + 1))
                                items.add(item)
                        state = self.link[state]
        return spans, {self.names[item] for item in items} - {None}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "found") -> DataFrame:
    """``docs`` with one more column: n_words, the hit spans in words, and the ids of the items.

    ``items`` has (item_id, text).  Words are runs of letters and digits, A-Z in lower
    case.  A null or empty text has no words and no hits; items without words hit
    nothing; items without an id hit but aren't named.
    """
    weighed = items.select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("bytes"))
    total = weighed.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    at = docs.columns.index("text")
    found = docs.withColumn(column, F.lit(None).cast(FOUND))
    for block in range(blocks):
        own = weighed.where(F.pmod(F.xxhash64("item_id", "bytes"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ItemAutomaton([(r["item_id"], bytes(r["bytes"] or b"")) for r in own], window))

        def scanned(parts: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for part in parts:
                rows = []
                for value, before in zip(utf8(part.column(at)), part.column(part.num_columns - 1).to_pylist()):
                    words = plain_words(value)
                    spans, names = automaton.find(words)
                    if before:
                        spans += [(s["start"], s["end"]) for s in before["spans"]]
                        names |= set(before["items"])
                    rows.append({"n_words": len(words), "items": sorted(names),
                                 "spans": [{"start": a, "end": b} for a, b in merged(spans)]})
                yield part.set_column(part.num_columns - 1, column, pa.array(rows, part.schema.types[-1]))

        found = found.mapInArrow(scanned, found.schema)
        if blocks > 1:
            found = stored(found, "found")
    return found


def hit_words(found: str = "found") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without passages of test items, all other columns as they are.

    Each hit span is cut from the text and a line break takes its place.  Where hits are
    more than the share ``most`` of all words, the whole document goes.
    """
    column = "found"
    while column in docs.columns:
        column += "_"
    found = find_items(docs, items, window, column)
    at = docs.columns.index("text")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(at).to_pylist()
            for i, found in enumerate(part.column(part.num_columns - 1).to_pylist()):
                if found["spans"]:
                    data, out, last = texts[i].encode(), [], 0
                    places = [m.span() for m in _WORD.finditer(data)]
                    for s in found["spans"]:
                        out.append(data[last : places[s["start"]][0]])
                        last = places[s["end"] - 1][1]
                    texts[i] = b"\n".join([*out, data[last:]]).decode()
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, part.schema.types[at])
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(part.schema)[:-1]))

    few = found.where(hit_words(column) <= most * F.col(f"{column}.n_words"))
    return few.mapInArrow(cut, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit_words() > 0).alias("contaminated"))
