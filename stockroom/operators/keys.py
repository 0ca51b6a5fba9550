"""Surrogate keys: dense, gap-free ids without a global window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id`` alone
leaves gaps.  Instead rows are numbered within their partitions and written, so that the
numbers stay, and each partition's numbers are shifted by the row count of the partitions
before it.  The counts are one row per partition, so that table is small by construction.
For ids in a given order, rows are first range-partitioned and sorted on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str | Column] = (), start: int | Column = 0,
                          id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start + 1, start + 2, ...`` in ``order_by`` order, or in any without one.

    The order must be total on the rows (ties get distinct but arbitrary ids).  The
    result then does not depend on how ``df`` is partitioned.
    """
    spark = df.sparkSession
    order = _order_columns(order_by)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    if order:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    path = fresh_folder(spark, "numbered")
    (df.withColumn("_sk_mono", F.monotonically_increasing_id())
     .withColumn("_sk_part", F.shiftright("_sk_mono", _LOCAL_BITS))
     .withColumn("_sk_local", F.col("_sk_mono").bitwiseAND((1 << _LOCAL_BITS) - 1))
     .drop("_sk_mono").write.parquet(path))
    placed = spark.read.parquet(path)
    offsets = (placed.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
               .withColumn("_sk_offset",
                           F.coalesce(F.sum("_sk_n").over(Window.orderBy("_sk_part")
                                                          .rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)))
               .drop("_sk_n"))
    numbered = placed.join(F.broadcast(offsets), "_sk_part")
    return (numbered.withColumn(id_col, (start_col + F.col("_sk_offset") + F.col("_sk_local") + 1).cast("bigint"))
            .drop("_sk_part", "_sk_local", "_sk_offset"))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest id of ``df``, 0 when it has no rows."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
