"""Edit-proof fingerprints, prefix tries and periodic runs against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockroom.llm import periods, piecewise, prefixes


# ------------------------------------------------------------------------- periodic runs
def runs_by_definition(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                continue
            length = i - start + q
            whole = words[start : start + length]
            if length >= max(12, 2 * q) and not any(whole[p:] == whole[:-p] for p in range(1, q)):
                found.append((start, length, q))
            start = i + 1
    return sorted(found)


def test_runs_match_their_definition():
    draw = random.Random(3)
    for _ in range(400):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            at, period = draw.randrange(60), draw.randrange(1, 15)
            for i in range(at + period, min(len(words), at + 5 * period)):
                words[i] = words[i - period]
        assert periods.periodic_runs(words) == runs_by_definition(words)


def test_likeness_is_one_less_the_edits():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(40))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for j, y in enumerate(b):
                row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
        assert piecewise._common(a, b) == row[-1]


# --------------------------------------------------------------------------- prefix trie
def trie_by_definition(turns, ids) -> list[tuple]:
    said = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(v)) for c, v in said.items()}
    members = defaultdict(list)
    for c, v in sorted(said.items()):
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in children
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    return sorted((len(k), m[0], members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
                   sha256(",".join(str(c) for c in m if len(said[c]) == len(k)).encode()).hexdigest()) for k, m in members.items())


@pytest.mark.parametrize("block", [3, 1024])
def test_trie_matches_its_definition(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    draw = random.Random(block)
    turns = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["Yes.", "No.", "😀"])) for c in range(40) for t in range(draw.randrange(1, 12))]
    turns += [(50, None, None, None), (50, None, "user", "Yes."), (50, 3, "user", None), (51, 1, "user", "Yes."), (51, 1, "user", "Yes."), (None, 1, "user", "No id.")]
    columns = "conv_id long, turn long, role string, text string"
    found = prefixes.prefix_trie(spark.createDataFrame(turns, columns).withColumn("depth", F.lit("taken")), spark.createDataFrame([(60,), (61,), (None,)], "conv_id long"))
    rows = [(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect()]
    assert sorted(rows, key=lambda r: (r[0], r[1])) == trie_by_definition(turns, [60, 61])
    assert prefixes.prefix_trie(spark.createDataFrame([], columns)).count() == 0
