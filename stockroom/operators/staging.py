"""Reading staged batches, whole repeated rows once.

Re-delivered files repeat whole staging rows under the same id, so a batch is
reduced to one row per id.  Two *different* rows sharing a business key within a
batch make the batch unpublishable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_staged(staging: DataFrame) -> DataFrame:
    """One row per staged id (rows equal in id are whole copies)."""
    return staging.distinct()


def batches_in_order(staging: DataFrame, batches: Sequence[int]) -> DataFrame:
    """The distinct rows of some load batches, with ``_at``, the place of their batch in
    ``batches``, counted from 1.  The filter on the batch reaches the scan."""
    place = F.array_position(F.array(*map(F.lit, batches)).cast("array<int>"), F.col("rowBatchId"))
    return distinct_staged(staging.where(F.col("rowBatchId").isin(list(batches)))).withColumn("_at", place.cast("int"))


def conflicting_keys(staged: DataFrame) -> DataFrame:
    """(rowBatchId, rowKey) pairs carried by more than one distinct staged id; NULL keys compare equal."""
    return (staged.groupBy("rowBatchId", "rowKey").agg(F.count_distinct("id").alias("n_ids"))
            .where(F.col("n_ids") > 1))


def staged_batch_ids(staging: DataFrame) -> list[int]:
    """The load batches present in a staging table, ascending (one row per batch)."""
    return [r[0] for r in staging.select("rowBatchId").distinct().orderBy("rowBatchId").collect()
            if r[0] is not None]
