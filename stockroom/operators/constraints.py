"""Key, NOT NULL and width constraints, checked over whole tables.

Parquet enforces none of the warehouse's declared constraints, so each is an
operator returning the offending rows; a publish refuses to write if any exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A write would break a declared key, NOT NULL or width constraint."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count.  NULLs compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def repeated_in_large(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """:func:`duplicate_keys` of a large table whose last key column hardly repeats, spread over ``tasks`` tasks.

    Rows that lack that column may be many.  They are counted where they are.
    """
    known = F.col(keys[-1]).isNotNull()
    return duplicate_keys(df.where(known).select(*keys).repartition(tasks, keys[-1]), keys).unionByName(duplicate_keys(df.where(~known), keys))


def repeated_new_keys(history: DataFrame, new: DataFrame, key: str = "rowKey") -> DataFrame:
    """Keys of ``new``, some rows of ``history``, that more than one row of ``history`` holds.

    Only the new keys are counted.  A history bucketed by the key is read in place, without
    grouping or moving it.  NULLs compare equal.
    """
    keys = new.select(key).distinct()
    held = history.select(key)
    keyed = held.join(keys, key, "left_semi").unionByName(held.where(F.col(key).isNull() & F.lit(not keys.where(F.col(key).isNull()).isEmpty())))
    return duplicate_keys(keyed, [key])
