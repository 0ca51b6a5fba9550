"""Documents that share most of their word n-grams: a Jaccard join by MinHash banding.

1. Each text becomes its set of hashed five-word shingles.  Texts with equal sets are
   copies and go on as one.
2. Bands of MinHash values are shuffled; texts that agree in a band share a bucket.  The
   numbers of bands and rows follow from the similarity and the wanted recall.
3. In every bucket, the full shingle sets are compared.  A pair that meets in several
   buckets counts in the first band only.  Large buckets are cut into blocks and every
   pair of blocks is compared in a task of its own, so no bucket is too large and no pair
   is left out.  Tasks return how many links each text has and the least text that it is
   connected to there, never the pairs.
4. Connected components of these are the classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table
from .components import components
from .texts import batches, mix, plain_words, shingles, utf8

WORDS = 5
SIMILARITY = 0.8
#: Texts of a bucket that are compared in one task with those of another block.
BLOCK_TEXTS = 192
#: Shingles a block has about; long texts make for more blocks.
BLOCK_SHINGLES = 1 << 19


def choose_bands(similarity: float, recall: float = 0.999, most: int = 100) -> tuple[int, int]:
    """(bands, rows): the most rows, and so the fewest chance meetings, that find a pair of
    ``similarity`` with probability ``recall`` by ``most`` hash values."""
    best = (most, 1)
    for rows in range(1, most + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


class _Signer:
    def __init__(self, bands: int, rows: int):
        draw = np.random.default_rng(5)
        self.shape = bands, rows
        self.factors = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.offsets = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64)[:, None]
        self.places = draw.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def buckets(self, items: np.ndarray) -> np.ndarray:
        """The bucket of each band: a hash of the band's least hash values."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for i in range(0, len(items), 4096):
            least = np.minimum(least, (items[i : i + 4096] * self.factors + self.offsets).min(axis=1))
        return mix((mix(least).reshape(self.shape) * self.places).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signed(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, text_hash, key, size, buckets) of each row; equal keys mean equal shingle sets."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def signed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _Signer(bands, rows)
        for part in parts:
            keys, sizes, buckets = [], [], []
            for text in utf8(part.column("text")):
                items = shingles(plain_words(text), words)
                keys.append(hashlib.md5(items if len(items) else b"=" + b" ".join(text.split())).digest())
                sizes.append(len(items))
                buckets.append(signer.buckets(items) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(keys, pa.binary()),
                 pa.array(sizes, pa.int32()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "key", "size", "buckets"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        signed, f"doc_id {kind}, text_hash long, key binary, size int, buckets array<long>")


def _linked(left: list[dict], right: list[dict] | None, band: int, similarity: float) -> Iterator[tuple]:
    """Compare the texts of one block, or of two, and return a row for each linked one."""
    rows = left + (right or [])
    sets = [np.frombuffer(r["items"], dtype=np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    owners = np.repeat(np.arange(len(rows)), sizes)[shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    middle = len(left) if right else 0
    common = np.zeros((len(left), len(rows) - middle), dtype=np.float32)
    width = max(1, (1 << 22) // len(rows))
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        here = slice(*np.searchsorted(columns, (at, at + width)))
        has = np.zeros((len(rows), width), dtype=np.float32)
        has[owners[here], columns[here] - at] = 1
        common += has[: len(left)] @ has[middle:].T
    alike = common >= similarity * (sizes[: len(left), None] + sizes[None, middle:] - common) - 1e-4
    a, b = np.nonzero(alike if right else np.triu(alike, 1))
    b = b + middle
    buckets = np.array([r["buckets"] for r in rows])
    first = (buckets[a] == buckets[b]).argmax(axis=1) == band
    a, b = a[first], b[first]
    if not len(a):
        return
    copies, links = np.array([r["copies"] for r in rows]), np.zeros(len(rows), dtype=np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    linked = np.nonzero(links)[0].tolist()
    heads: dict[int, int] = {}
    for i in sorted(linked, key=lambda i: (rows[i]["first_id"] is not None, rows[i]["first_id"], rows[i]["key"])):
        heads.setdefault(int(label[i]), i)
    for i in linked:
        head = rows[heads[int(label[i])]]["key"]
        yield rows[i]["key"], rows[i]["first_id"], head if head != rows[i]["key"] else None, int(links[i])


def _compare(candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """(key, first_id, head, links): what each text is linked to in each pair of blocks."""
    kind = candidates.schema["first_id"].dataType.simpleString()
    head = f"bucket long, band int, i int, j int, block int, key binary, first_id {kind}, copies long, buckets array<long>"

    def dealt(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in parts:
                for text, r in zip(utf8(part.column("text")), part.drop_columns(["text"]).to_pylist()):
                    items = shingles(plain_words(text), words).tobytes()
                    for m in r["met"]:
                        own = int.from_bytes(r["key"][:6], "little") % m["blocks"]
                        for other in range(m["blocks"]):
                            yield (m["bucket"], m["band"], min(own, other), max(own, other), own,
                                   r["key"], r["first_id"], r["copies"], r["buckets"], items)
        yield from batches(schema, rows(), 256)

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            every = (r for part in parts for r in part.to_pylist())
            for (_, i, j), group in groupby(every, key=lambda r: (r["bucket"], r["i"], r["j"])):
                blocks: dict[int, dict[bytes, dict]] = {i: {}, j: {}}
                for r in group:
                    blocks[r["block"]][r["key"]] = r
                    band = r["band"]
                left, right = list(blocks[i].values()), list(blocks[j].values()) if i < j else None
                if left and (right or i == j):
                    yield from _linked(left, right, band, similarity)
        yield from batches(result, rows())

    numbers = {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string())
    schema = pa.schema([
        ("bucket", pa.int64()), ("band", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("block", pa.int32()),
        ("key", pa.binary()), ("first_id", numbers), ("copies", pa.int64()), ("buckets", pa.list_(pa.int64())),
        ("items", pa.binary())])
    result = pa.schema([("key", pa.binary()), ("first_id", numbers), ("head", pa.binary()), ("links", pa.int64())])
    return candidates.mapInArrow(dealt, head + ", items binary").repartition("bucket", "i", "j").sortWithinPartitions(
        "bucket", "i", "j").mapInArrow(compared, f"key binary, first_id {kind}, head binary, links long")


def near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = 0.999) -> DataFrame:
    """(doc_id, text_hash, class_key, class_id, links) of each row of ``docs`` (doc_id, text).

    Links are the other rows whose shingle sets have a Jaccard similarity of ``similarity``
    or more; a class is what links connect, named by its least doc_id.  Case and
    punctuation don't count.  A text of fewer words than a shingle is one shingle; texts
    without any word are alike only if equal, null being an empty text.  Repeated rows
    are copies like any other.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(_signed(docs, words, bands, rows), "signed")
    texts = stored(signed.groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"),
        F.max("size").alias("size"), F.max("buckets").alias("buckets")), "texts")

    meetings = texts.select("key", "size", F.posexplode("buckets").alias("band", "bucket"))
    crowded = meetings.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("who"), F.min("band").alias("band"),
        F.sum("size").alias("size")).where("n > 1")
    # Texts that meet in several bands and with nobody else are compared once.
    crowded = crowded.groupBy("who", "n").agg(F.min(F.struct("band", "bucket", "size")).alias("b")).select(
        "b.bucket", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("b.size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    met = meetings.select("key", "band", "bucket").join(crowded, "bucket").groupBy("key").agg(
        F.collect_list(F.struct("bucket", "band", "blocks")).alias("met"))
    wanted = texts.join(met, "key").select("key", "first", "copies", "buckets", "met")
    candidates = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.text_hash"))
    ).select("text", "key", F.col("doc_id").alias("first_id"), "copies", "buckets", "met")

    links = stored(_compare(candidates, words, similarity), "links")
    nodes = links.select(F.col("key").alias("node"), F.struct("first_id", "key").alias("label"))
    classes = components(nodes, links.where("head is not null").select(F.col("key").alias("a"), F.col("head").alias("b")))
    found = stored(
        texts.select("key", "first", "copies")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(classes.select(F.col("node").alias("key"), "label"), "key", "left")
        .select("key", F.coalesce("label.key", "key").alias("class_key"),
                F.when(F.col("label").isNull(), F.col("first.doc_id")).otherwise(F.col("label.first_id")).alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    return signed.select("doc_id", "text_hash", "key").join(found, "key").select("doc_id", "text_hash", "class_key", "class_id", "links")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies each document belongs to, and how many others it is linked to."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "links")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, that of the least doc_id, with all columns as they are."""
    kept = stored(near_copies(docs).groupBy("class_key", "doc_id", "text_hash").agg(F.count("*").alias("rows")).groupBy("class_key").agg(
        F.min(F.struct("doc_id", "text_hash", "rows")).alias("row")).select("row.*"), "kept")
    one = docs.alias("all").join(kept.alias("kept"), F.col("all.doc_id").eqNullSafe(F.col("kept.doc_id"))
                                 & (F.xxhash64("all.text") == F.col("kept.text_hash")), "left_semi")
    return one if kept.where("rows > 1").isEmpty() else one.dropDuplicates(["doc_id", "text"])
