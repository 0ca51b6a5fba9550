"""Stored sums of the sales facts, kept in step with each load, so that reports need not read all history.

The sums are kept for each load batch and merged when they are read.  A load adds the sums of
its own facts and touches no others.  They hold no prices: reports value them at current
ones, so a price change still restates the past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.spread import tasks_for
from ..sources.warehouse import Warehouse

SUMMARY_KEY = ("idStore", "idProduct", "idCalender")


def refresh_summary(wh: Warehouse, batches: Sequence[int] | None = None) -> None:
    """Bring the summary in step with the facts that some load batches brought, or with all.

    Only those facts are read.  Repeating a refresh changes nothing.
    """
    facts = wh.stored("sales_fact")
    if batches is not None:
        facts = facts.where(F.col("loadBatchId").isin(list(batches)))
    wh.replace_partitions("sales_summary", facts.groupBy("loadBatchId", *SUMMARY_KEY).agg(
        F.sum("unitsSold").alias("total_units"), F.count(F.lit(1)).alias("n_lines"), F.max("rowBatchId").alias("last_batch")))


def sales_summary(wh: Warehouse) -> DataFrame:
    """Units, lines and last load batch per store, product and day.

    Few sums have a like in another batch, so they are not merged before they are moved."""
    sums = wh.table("sales_summary")
    return sums.repartition(tasks_for(sums), *SUMMARY_KEY).groupBy(*SUMMARY_KEY).agg(
        F.sum("total_units").alias("total_units"), F.sum("n_lines").alias("n_lines"), F.max("last_batch").alias("last_batch"))


def summarised_sales(wh: Warehouse) -> DataFrame:
    """The summary in the form of sales lines, for reports on units, turnover and costs."""
    return wh.table("sales_summary").select(*SUMMARY_KEY, F.col("total_units").alias("unitsSold"))
