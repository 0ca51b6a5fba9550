"""Merges into published tables: Type 1 upsert for dimensions, insert-only for facts.

Rows from several load batches are merged at once.  Their column ``_at`` is the place of
their batch in the order of loading, counted from 1, and 0 stands for what was there before.
Merge keys compare exactly (case and spaces matter).  A table holds one NULL key at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(source: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per key: the attributes and batch of its last row, and in ``since`` and
    ``firstBatchId`` the place and batch of its first."""
    return source.groupBy("rowKey").agg(
        F.max_by(F.struct(*attributes, "rowBatchId"), "_at").alias("_last"),
        F.min(F.struct("_at", "rowBatchId")).alias("_first"),
    ).select("rowKey", "_last.*", F.col("_first._at").alias("since"), F.col("_first.rowBatchId").alias("firstBatchId"))


def upsert_type1(held: DataFrame, latest: DataFrame, inserted: DataFrame, attributes: Sequence[str], now: dt.datetime) -> DataFrame:
    """``held`` after a Type 1 upsert of ``latest`` (one row per key), of which ``inserted`` are
    the new keys with their ids.

    Known keys take the new attributes, ``rowBatchId`` and ``rowModified``, and keep ``id`` and
    ``rowCreated``.  Nothing is deleted.
    """
    stamp = F.lit(now).cast("timestamp")
    taken = (*attributes, "rowBatchId")
    source = latest.select(F.col("rowKey").alias("_key"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in taken])
    joined = held.join(source, F.col("rowKey").eqNullSafe(F.col("_key")), "left")
    updated = joined.withColumns({c: F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in taken}
                                 | {"rowModified": F.when(F.col("_hit"), stamp).otherwise(F.col("rowModified"))})
    return updated.select(*held.columns).unionByName(
        inserted.withColumns({"rowCreated": stamp, "rowModified": stamp}).select(*held.columns))


def insert_new(history: DataFrame, source: DataFrame) -> DataFrame:
    """The first row of each key in ``source`` whose key is not yet in ``history``.

    A known key is ignored even if its values differ.  A row without a key is known if the
    same batch has already brought one.
    """
    first = source.withColumn("_nth", F.row_number().over(Window.partitionBy("rowKey").orderBy("_at"))).where("_nth = 1").drop("_nth")
    keyed = first.where(F.col("rowKey").isNotNull()).join(history.select("rowKey"), "rowKey", "left_anti")
    keyless = first.where(F.col("rowKey").isNull()).join(
        history.where(F.col("rowKey").isNull()).select("rowBatchId"), "rowBatchId", "left_anti")
    return keyed.unionByName(keyless)


def second_missing_keys(held: DataFrame, source: DataFrame) -> DataFrame:
    """(_at, owner) of the rows without a key in ``source`` that come after one of another batch.

    ``held`` has the batches of published rows without a key.  Each batch counts once, so there
    are few rows.
    """
    every = held.toDF("rowBatchId").distinct().select(F.lit(0).alias("_at"), "rowBatchId").unionByName(
        source.where(F.col("rowKey").isNull()).select("_at", "rowBatchId"))
    owned = every.withColumns({"owner": F.first("rowBatchId").over(Window.orderBy("_at")),
                               "_since": F.min("_at").over(Window.partitionBy("rowBatchId"))})
    return owned.where((F.col("_since") > 0) & ~F.col("rowBatchId").eqNullSafe(F.col("owner"))).select("_at", "owner")
