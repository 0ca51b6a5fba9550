"""Find credentials in texts, also those in several parts, with Spark SQL functions only.

Strong patterns (an assigned password or token, an access key id, a long hex string) are
reported wherever they match.  Weak ones (a login name, a value that may be a key) are
common in ordinary text.  They are reported only with a complementary part nearby: an
identifier needs a secret, and a possible secret needs an identifier or an endpoint.  An
interval join within each text finds these parts: places are cut into cells as wide as
the reach, and only the least and greatest place of each kind in a cell go into the join,
so a text full of candidates never makes pairs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stored import stored
from ..sources.tables import read_table

#: Characters within which parts of a credential belong together.
REACH = 300
MASK = "[removed]"

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: Cheap tests that most texts fail; a text that fails one has no match of the patterns behind it.
GATES = {
    "names": r"(?i)(?:pass|pwd|secret|token|key|user|login|client|credential)\w{0,8}" + _ASSIGNED,
    "runs": r"[A-Za-z0-9+/]{20}",
    "links": r"://",
}
#: Kind: (pattern, number of the group that has the value, least length of the value, role, gate).
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 6, "secret", "names"),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 0, "identifier", "runs"),
    "hex": (r"[0-9a-f]{24,}", 0, 0, "secret", "runs"),
    "login": (r"(?i)(?:access_?key_?id|client_?id|user(?:_?name)?|login)" + _ASSIGNED + r"[A-Za-z0-9@._+-]{3,}", 0, 0, "identifier", "names"),
    "key": (r"(?i)(?:pwd|passphrase|credential|(?:access|private|secret|account)_?key)" + _ASSIGNED + r"[^\s\"',;]{4,}", 0, 0, "secret", "names"),
    "blob": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 0, "secret", "runs"),
    "endpoint": (r"(?:https?|ftp|sftp|ssh|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", 0, 0, "endpoint", "links"),
}
STRONG = ("assign", "access", "hex")
#: What a weak candidate needs nearby.
COMPLEMENTS = {"login": ("secret",), "key": ("identifier", "endpoint"), "blob": ("identifier", "endpoint")}
_BLOCK = 512


def _starts(lengths: Column) -> Column:
    """Where each element begins if elements of these lengths stand in a row.

    Sums run within blocks and over blocks, as growing one long array copies it each time.
    """
    def running(of: Column, first: Column) -> Column:
        return F.slice(F.aggregate(of, F.array(first), lambda out, n: F.concat(out, F.array(F.element_at(out, -1) + n))), 1, F.size(of))

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK)),
                         lambda i: F.slice(lengths, i, F.lit(_BLOCK)))
    bases = running(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda x, y: x + y)), zero)
    return F.flatten(F.zip_with(blocks, bases, running))


def _candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, parts): kind, start and end of every match of every pattern, in code points."""
    text = F.coalesce("text", F.lit(""))
    gates = {g: F.col(f"gates.{g}") for g in GATES}
    docs = docs.select("doc_id", "text", F.struct(*(
        (text.contains(p) if g == "links" else text.rlike(p)).alias(g) for g, p in GATES.items())).alias("gates"))
    lengths = {}
    for kind, (pattern, value, _, _, gate) in PATTERNS.items():
        # Each match with the text before it; the last has the rest of the text and no match.
        flags, bare = ("(?i)", pattern[4:]) if pattern.startswith("(?i)") else ("", pattern)
        every = F.lit(f"{flags}((?s:.*?))({bare}|\\z)")
        groups = F.arrays_zip(*(F.regexp_extract_all(text, every, F.lit(g)).alias(name)
                                for name, g in (("before", 1), ("hit", 2), ("value", 2 + value))))
        lengths[kind] = F.when(gates[gate] & text.rlike(pattern), F.transform(groups, lambda m: F.struct(
            F.length(m["before"]).cast("long").alias("before"), F.length(m["hit"]).cast("long").alias("hit"),
            F.length(m["value"]).alias("value"))))
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *(v.alias(k) for k, v in lengths.items()))
    placed = cut.select("doc_id", "text_hash", *(F.when(F.col(k).isNotNull(), F.zip_with(
        k, _starts(F.transform(k, lambda m: m["before"] + m["hit"])),
        lambda m, at: F.struct(F.lit(k).alias("kind"), (at + m["before"]).alias("start"),
                               (at + m["before"] + m["hit"]).alias("end"), m["value"].alias("value")))).alias(k)
        for k in PATTERNS))
    return placed.select("doc_id", "text_hash", F.concat(*(F.transform(
        F.filter(F.coalesce(k, F.array()), lambda m: (m["end"] > m["start"]) & (m["value"] >= PATTERNS[k][2])),
        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        for k in PATTERNS)).alias("parts"))


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """(doc_id, text_hash, linked): the weak candidates of each text with a complementary part in reach."""
    role = F.create_map(*(F.lit(x) for k, p in PATTERNS.items() for x in (k, p[3])))
    # Rows of the same id and text have the same parts; one of them is enough.
    parts = found.where(F.exists("parts", lambda p: p["kind"].isin(list(COMPLEMENTS))) & (F.size("parts") > 1)).groupBy(
        "doc_id", "text_hash").agg(F.first("parts").alias("parts")).select(
        "doc_id", "text_hash", F.explode("parts").alias("part")).select(
        "doc_id", "text_hash", "part", F.floor(F.col("part.start") / reach).alias("cell"))
    near = parts.groupBy(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_text"), "cell", role[F.col("part.kind")].alias("role")).agg(
        F.min("part.start").alias("least"), F.max("part.start").alias("most"))
    weak = parts.where(F.col("part.kind").isin(list(COMPLEMENTS))).select(
        "doc_id", "text_hash", "part", F.explode(F.array(*(F.col("cell") + i for i in (-1, 0, 1)))).alias("in_cell"))
    needs = F.create_map(*(x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    start = F.col("part.start")
    return weak.join(near, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_text"))
                     & (F.col("in_cell") == F.col("cell")) & F.array_contains(needs[F.col("part.kind")], F.col("role"))
                     & (F.col("least") <= start + reach) & (F.col("most") >= start - reach), "left_semi").groupBy(
        F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_text")).agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, text_hash, strong, spans) of each row of ``docs`` (doc_id, text).

    Both are arrays of (start, kind, end), in order of start and then of ``PATTERNS``;
    ``spans`` has the strong and the linked ones.  Places are code points, end exclusive.
    A null or empty text has none.
    """
    found = stored(_candidates(docs), "secrets")
    kinds = F.array(*map(F.lit, PATTERNS))

    def ordered(parts: Column) -> Column:
        ranked = F.array_sort(F.transform(parts, lambda p: F.struct(
            p["start"].alias("start"), F.array_position(kinds, p["kind"]).alias("rank"), p["end"].alias("end"), p["kind"].alias("kind"))))
        return F.transform(ranked, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))

    strong = F.filter("parts", lambda p: p["kind"].isin(list(STRONG)))
    return found.join(_linked(found, reach), F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_text")), "left").select(
        "doc_id", "text_hash", ordered(strong).alias("strong"),
        ordered(F.concat(strong, F.coalesce("linked", F.array()))).alias("spans"))


def remove_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, all other columns as they are."""
    spans = find_secrets(docs, reach).where(F.size("spans") > 0).groupBy(
        F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_text")).agg(F.first("spans").alias("spans"))
    # Spans that overlap become one.
    joined = F.aggregate("spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), lambda out, s: F.when(
        (F.size(out) > 0) & (s["start"] <= F.element_at(out, -1)["end"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["start"].alias("start"), F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(out, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    spans = spans.select("in_id", "in_text", joined.alias("masked"))
    row, hidden = docs.alias("row"), spans.alias("hidden")
    text = F.col("row.text")
    masked = F.col("hidden.masked")
    clean = F.concat(F.array_join(F.transform(masked, lambda s, i: F.concat(
        _between(text, F.when(i > 0, F.get(masked, i - 1)["end"]).otherwise(0), s["start"]), F.lit(MASK))), ""),
        _between(text, F.element_at(masked, -1)["end"], F.length(text)))
    return row.join(hidden, F.col("row.doc_id").eqNullSafe(F.col("hidden.in_id")) & (F.xxhash64(text) == F.col("hidden.in_text")), "left").select(
        *(F.when(masked.isNotNull(), clean).otherwise(text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: counts of the strong kinds, and the places of all."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.size(F.filter("strong", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in STRONG),
        F.sha2(_written("strong").cast("binary"), 256).alias("base_sha256"), _written("spans").alias("spans"))
