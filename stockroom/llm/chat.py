"""Recover who says what in a plain transcript, and write it in one canonical form.

Speaker markers ("User:", "### Assistant") are missing from some turns and stand by
chance in others, so a marker alone doesn't decide.  A hidden Markov model has two states
for each role, the first line of a turn and the lines after it.  It weighs markers, line
features and the usual order of roles, and Viterbi's algorithm finds the likeliest roles of
all lines together.  Its line features and turn order are counted in labelled turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from .texts import utf8

ROLES = ("system", "user", "assistant")
#: Names that transcripts give each role.
SPEAKERS = {"system": "system|instructions?", "user": "user|human|question|q|me", "assistant": "assistant|ai|bot|answer|a|model"}
_MARKER = re.compile(
    r"\s*(?:#+\s*|\*\*|\[|<\|?)?(?:" + "|".join(f"(?P<{r}>{n})" for r, n in SPEAKERS.items())
    + r")(?:\*\*|\]|\|?>)?\s*(?::(?:\*\*)?|(?<=[\]>])|$)\s*", re.IGNORECASE)
#: Chances that the first line of a turn has its role's marker, none, or another's; and
#: that a later line has any.
MARKED, UNMARKED, LATER_MARKED = 0.7, 0.28, 0.01
LENGTHS = (20, 80, 200, 500)
FEATURES = len(LENGTHS) + 1
TURNS = ArrayType(StructType().add("role", StringType()).add("text", StringType()))


@dataclass(frozen=True)
class ChatModel:
    """Log probabilities: ``lines`` by state, question mark and length; ``moves`` from state to state; ``start``."""

    lines: np.ndarray
    moves: np.ndarray
    start: np.ndarray


def _feature(line: Column) -> Column:
    length = sum(((F.length(line) > n).cast("int") for n in LENGTHS), F.lit(0))
    return length + F.when(F.rtrim(line).endswith("?"), FEATURES).otherwise(0)


def fit(turns: DataFrame) -> ChatModel:
    """Count in ``turns`` (conv_id, turn, role, text); rows with another role or none are left out.

    A state is twice the role's number, and one more for lines after the first.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    named = turns.where(F.col("role").isin(*ROLES)).select("conv_id", "turn", role.cast("int").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lines = np.ones((6, 2 * FEATURES))
    counted = named.select("role", F.posexplode(F.split("text", "\n")).alias("at", "line")).groupBy(
        (2 * F.col("role") + (F.col("at") > 0).cast("int")).alias("state"), _feature(F.col("line")).alias("feature")).count()
    for r in counted.collect():
        lines[r["state"], r["feature"]] += r["count"]
    order, start = np.ones((3, 3)), np.ones(3)
    # The turn before is looked up in blocks of turns, and for the first of a block in the last block.
    named = named.withColumn("block", F.floor(F.col("turn") / 1000))
    blocks = named.groupBy("conv_id", "block").agg(F.max_by("role", F.coalesce("turn", F.lit(0))).alias("last")).select(
        F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), F.lag("last").over(Window.partitionBy("conv_id").orderBy("block")).alias("_last"))
    before = F.coalesce(F.lag("role").over(Window.partitionBy("conv_id", "block").orderBy("turn")), "_last")
    placed = named.join(blocks, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("block").eqNullSafe(F.col("_block")))
    for r in placed.select("role", before.alias("before")).groupBy("before", "role").count().collect():
        if r["before"] is None:
            start[r["role"]] += r["count"]
        else:
            order[r["before"], r["role"]] += r["count"]
    moves = np.full((6, 6), 1e-12)
    for a in range(3):
        first, later = lines[2 * a].sum(), lines[2 * a + 1].sum()
        for state in (2 * a, 2 * a + 1):
            moves[state, 2 * a + 1] = later / (first + later)
            moves[state, ::2] = first / (first + later) * order[a] / order[a].sum()
    first = np.full(6, 1e-12)
    first[::2] = start / start.sum()
    return ChatModel(np.log(lines / lines.sum(axis=1, keepdims=True)), np.log(moves), np.log(first))


def _marker(line: str) -> tuple[int | None, int]:
    """The role that a line's marker names, and where the marker ends."""
    found = _MARKER.match(line)
    return (ROLES.index(found.lastgroup), found.end()) if found else (None, 0)


def _marker_chances() -> np.ndarray:
    chances = np.full((6, 4), LATER_MARKED / 3)
    chances[::2] = (1 - MARKED - UNMARKED) / 2
    chances[::2, 3], chances[1::2, 3] = UNMARKED, 1 - LATER_MARKED
    for i in range(3):
        chances[2 * i, i] = MARKED
    return np.log(chances)


def turns_of(text: str, model: ChatModel) -> list[dict[str, str]]:
    """The turns of one transcript; an empty one has none."""
    if not text.strip():
        return []
    lines, marks = text.split("\n"), _marker_chances()
    markers = [_marker(line) for line in lines]
    best, back = model.start, []
    for i, (line, (role, end)) in enumerate(zip(lines, markers)):
        said = line[end:]
        feature = sum(len(said) > n for n in LENGTHS) + FEATURES * said.rstrip().endswith("?")
        if i:
            paths = best[:, None] + model.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0)
        best = best + marks[:, 3 if role is None else role] + model.lines[:, feature]
    states = [int(best.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    turns: list[dict[str, str]] = []
    for line, (role, end), state in zip(lines, markers, reversed(states)):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": line[end:] if role == state // 2 else line})
        else:
            turns[-1]["text"] += "\n" + line
    return [{"role": t["role"], "text": t["text"].strip("\n")} for t in turns]


def parse(transcripts: DataFrame, model: ChatModel) -> DataFrame:
    """``transcripts`` without ``text`` but with ``turns``, an array of role and text.

    A null or blank transcript has no turns.
    """
    at, others = transcripts.columns.index("text"), [c for c in transcripts.columns if c not in ("text", "turns")]
    schema = transcripts.select(*others).schema.add("turns", TURNS)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parsed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            turns = pa.array([turns_of(t.decode(), model) for t in utf8(part.column(at))], kind)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), turns], [*others, "turns"])

    return transcripts.mapInArrow(parsed, schema)


def render(turns: str = "turns") -> Column:
    """The canonical form: each turn as ``<|role|>``, its text and ``<|end|>``, on lines of their own.

    ``<|`` inside a text becomes ``<\\|``, so no text can pass for a marker; :func:`read` turns it back.
    """
    safe = lambda text: F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), safe(t["text"]), F.lit("\n<|end|>"))), "\n")


def read(rendered: str) -> Column:
    """The turns, an array of role and text, of a column in canonical form."""
    turn = r"(?s)<\|(\w+)\|>\n(.*?)\n<\|end\|>"
    part = lambda group: F.regexp_extract_all(rendered, F.lit(turn), F.lit(group))
    return F.zip_with(part(1), part(2), lambda role, text: F.struct(
        role.alias("role"), F.regexp_replace(text, r"<(\\*)\\\|", "<$1|").alias("text")))
