"""Surrogate-key lookups from staged business numbers to dimension ids.

Staged ``idStore``/``idProduct`` are integers; a dimension's ``rowKey`` is text.  A
staged number resolves to the dimension row whose trimmed ``rowKey`` reads as that
integer.  A number read from two different keys (``'7'`` and ``'007'``) is
ambiguous and fails the job when a fact uses it; non-numeric keys never match.

The dimension side is first reduced to one row per number, so the join never
multiplies facts, and the ambiguity test rides on the same join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import business_number, fail_if


def keyed_by_number(dim: DataFrame, prefix: str) -> DataFrame:
    """One row per business number of ``dim``: (number, id of the smallest match, matches)."""
    return (dim.select(business_number("rowKey").alias(f"{prefix}_number"), F.col("id"))
            .where(F.col(f"{prefix}_number").isNotNull())
            .groupBy(f"{prefix}_number")
            .agg(F.min("id").alias(f"{prefix}_match"), F.count(F.lit(1)).alias(f"{prefix}_matches")))


def lookup_surrogate_key(facts: DataFrame, dim: DataFrame, fk: str, out: str, entity: str) -> DataFrame:
    """``facts`` with ``out`` = the id of the ``dim`` row ``fk`` resolves to, or NULL."""
    p = f"_lk_{out}"
    keyed = keyed_by_number(dim, p)
    joined = facts.join(keyed, F.col(fk).cast("bigint") == F.col(f"{p}_number"), "left")
    message = f"{fk} value matches more than one {entity} business key"
    return (joined.withColumn(out, fail_if(F.col(f"{p}_matches") > 1, message, F.col(f"{p}_match")).cast("bigint"))
            .drop(f"{p}_number", f"{p}_match", f"{p}_matches"))


def lookup_key_in_time(facts: DataFrame, keys: DataFrame, fk: str, out: str, entity: str) -> DataFrame:
    """``facts`` with ``out`` = the id that ``fk`` resolves to at the time of the fact, or NULL.

    ``keys`` (rowKey, id, since) has a dimension's keys and the place in the order of loading
    from which each is there; a fact's own place is ``_at``.  Where ``fk`` matches two keys by
    then, ``<out>_problem`` says so.
    """
    p = f"_lk_{out}"
    by_age = Window.partitionBy(f"{p}_number").orderBy("since", "id")
    numbered = (keys.select(business_number("rowKey").alias(f"{p}_number"), "id", "since").where(F.col(f"{p}_number").isNotNull())
                .select(f"{p}_number", F.col("id").alias(f"{p}_id"), F.col("since").alias(f"{p}_since"),
                        F.lead("since").over(by_age).alias(f"{p}_second"), F.row_number().over(by_age).alias(f"{p}_nth"))
                .where(F.col(f"{p}_nth") == 1))
    joined = facts.join(numbered, F.col(fk).cast("bigint") == F.col(f"{p}_number"), "left")
    return joined.withColumns({
        out: F.when(F.col(f"{p}_since") <= F.col("_at"), F.col(f"{p}_id")),
        f"{out}_problem": F.when(F.col(f"{p}_second") <= F.col("_at"), F.lit(f"{fk} value matches more than one {entity} business key")),
    }).drop(*[f"{p}_{c}" for c in ("number", "id", "since", "second", "nth")])


def lookup_date_key(facts: DataFrame, calendar: DataFrame, date_col: str = "idCalender",
                    out: str = "datekey", fail: bool = True) -> DataFrame:
    """``facts`` with ``out`` = the datekey of the calendar row of that date, or NULL.

    The calendar holds one row per day, so it is broadcast.  A date listed twice fails the
    job or, without ``fail``, is told in ``<out>_problem``."""
    p = f"_lk_{out}"
    days = (calendar.where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias(f"{p}_date"))
            .agg(F.min("datekey").alias(f"{p}_key"), F.count(F.lit(1)).alias(f"{p}_n")))
    joined = facts.join(F.broadcast(days), F.col(date_col) == F.col(f"{p}_date"), "left")
    twice, message = F.col(f"{p}_n") > 1, "calendar lists a date twice"
    found = ({out: fail_if(twice, message, F.col(f"{p}_key"))} if fail
             else {out: F.col(f"{p}_key"), f"{out}_problem": F.when(twice, F.lit(message))})
    return joined.withColumns(found).drop(f"{p}_date", f"{p}_key", f"{p}_n")


def resolve_sales(batch: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """A staged sales batch with ``store_id``, ``product_id`` and ``datekey`` (NULL when unresolved)."""
    out = lookup_surrogate_key(batch, stores, "idStore", "store_id", "store")
    out = lookup_surrogate_key(out, products, "idProduct", "product_id", "product")
    return lookup_date_key(out, calendar)


def resolve_inventory(batch: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """A staged stock batch with ``store_id`` and ``product_id`` (NULL when unresolved)."""
    out = lookup_surrogate_key(batch, stores, "idStore", "store_id", "store")
    return lookup_surrogate_key(out, products, "idProduct", "product_id", "product")


def orphan_facts(facts: DataFrame, dim: DataFrame, fk: str) -> DataFrame:
    """Rows of ``facts`` whose non-NULL ``fk`` resolves to no row of ``dim`` (an anti join)."""
    keyed = keyed_by_number(dim, "_orph")
    return (facts.where(F.col(fk).isNotNull())
            .join(keyed, F.col(fk).cast("bigint") == F.col("_orph_number"), "left_anti"))


def join_by_business_key(facts: DataFrame, dim: DataFrame, fk: str) -> DataFrame:
    """Inner join of ``facts`` to every ``dim`` row whose rowKey reads as ``fk`` (may repeat facts)."""
    numbered = dim.withColumn("_bk_number", business_number("rowKey")).where(F.col("_bk_number").isNotNull())
    return facts.join(numbered, F.col(fk).cast("bigint") == F.col("_bk_number"), "inner").drop("_bk_number")
