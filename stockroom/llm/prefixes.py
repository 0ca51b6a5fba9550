"""The trie of conversations: every distinct beginning once, with how many conversations share it.

Conversations that are equal from start to end are collapsed into one weighted sequence first, so
copies cost nothing after that.  Each turn then has the digest of all turns up to it: the
exclusive or of digests of (place, role, text).  That can be aggregated in blocks, so no task needs all turns of a long
conversation.  A sequence is a leaf if no other goes on from its end.  Nodes are the sums of
the weighted sequences over equal digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.stored import stored

#: Turns of a conversation, and ids of conversations, that are gathered at a time.
BLOCK = 1024
#: What tells a node from others: its depth and the two halves of its digest.
NODE = ["depth", "a", "b"]


def running(rows: DataFrame, block: Column, order: list[Column], values: dict[str, Column],
            total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with running totals of ``values`` over each conversation, in blocks that follow ``order``."""
    rows = rows.withColumn("_block", block)
    blocks = rows.groupBy("conv_id", "_block").agg(*[total(v).alias(f"_{c}") for c, v in values.items()])
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "_block", *[F.coalesce(total(F.col(f"_{c}")).over(before), F.lit(0)).alias(f"_{c}") for c in values])
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Values are read before any of their names is given to a total.
    summed = rows.select("*", *[total(v).over(within).alias(f"_within_{c}") for c, v in values.items()])
    return summed.join(blocks, ["conv_id", "_block"]).withColumns(
        {c: add(F.col(f"_{c}"), F.col(f"_within_{c}")) for c in values}).drop("_block", *[f"{p}{c}" for c in values for p in ("_", "_within_")])


def placed(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1: by turn, null first, then by role and text."""
    return running(turns, F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))), [F.col("turn"), F.col("role"), F.col("text")],
                   {"place": F.lit(1)}, F.sum, lambda a, b: a + b)


def _digests(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, n_chars) of each turn: the digests up to it and up to the one before."""
    said = placed(turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    own = said.select("conv_id", F.col("place").alias("depth"), F.xxhash64("place", "role", "text").alias("own_a"),
                      F.xxhash64("text", "place", F.lit("b"), "role").alias("own_b"), F.char_length("text").alias("n_chars"))
    digests = running(own, F.floor(F.col("depth") / BLOCK), [F.col("depth")], {"a": F.col("own_a"), "b": F.col("own_b")},
                      F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return digests.withColumns({"up_a": F.col("a").bitwiseXOR(F.col("own_a")), "up_b": F.col("b").bitwiseXOR(F.col("own_b"))}).drop("own_a", "own_b")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the ascending, comma-joined ids of the conversations that end in a node.

    Ids are joined in blocks, and the blocks are hashed one after another.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for part in parts:
            done = []
            for *key, ids in zip(*(part.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append({**dict(zip(NODE, node)), "ends_sha256": digest.hexdigest()})
                    node, digest = key, sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{**dict(zip(NODE, node)), "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(hashed, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each.

    ``conversations`` (conv_id) adds those without turns, which end in the root.  Turns are ordered by number, null
    first, then by role and text.  A null role or text is empty, repeated rows are repeated turns, and turns without a
    conv_id belong to no conversation.  Without conversations there are no nodes.

    A node has its smallest conversation, depth, parent's smallest conversation, numbers of conversations, children and leaves
    below it, the code points that all nodes from it on save by being kept once, and the digest of
    the conversations that end in it.
    """
    rows = stored(_digests(turns), "digests")
    root = [F.lit(0).cast("long").alias(c) for c in NODE]
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(
        conversations.where(F.col("conv_id").isNotNull()).select("conv_id"))
    last = rows.select("conv_id", *NODE).unionByName(ids.distinct().select("conv_id", *root)).groupBy("conv_id").agg(
        F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    last = stored(last, "ends")

    # Equal conversations become one sequence, known by its smallest conversation.
    whole = last.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    paths = rows.join(whole.select("conv_id", "weight"), "conv_id").unionByName(
        whole.select("conv_id", "weight", *root, *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], F.lit(0).alias("n_chars")))
    paths = stored(paths, "paths")
    inner = paths.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct()
    leaves = whole.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = paths.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.max("n_chars").alias("n_chars"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    nodes = stored(nodes, "nodes")

    # What a node saves counts once, on the path of its smallest conversation, for every node above it.
    saved = paths.select("conv_id", *NODE).join(
        nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")), ["conv_id", "depth"], "left").fillna(0, ["saved"])
    below = running(saved, -F.floor(F.col("depth") / BLOCK), [F.desc("depth")], {"saved_tokens": F.col("saved")}, F.sum, lambda a, b: a + b).groupBy(
        *NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(children, NODE, "left").join(below, NODE).join(_end_digests(last), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
