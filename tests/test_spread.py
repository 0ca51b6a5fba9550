"""Large tables are spread over more tasks, so that no task has to hold much more than others.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import spread
from stockroom.plans import audits, prices, summaries
from stockroom.schemas import STAGING_TABLES, TABLES
from stockroom.sources.tables import TableFolder

from .golden import LANDED, write_folder

LINES = 40


@pytest.fixture(scope="module")
def folder(spark) -> str:
    day = dt.date(2023, 2, 1)
    return write_folder(spark, f"{tempfile.mkdtemp(prefix='stockroom-spread-')}/tables", {
        "store_dim": [(1, "1", "North", "Oslo", "Mall", 0, LANDED, LANDED)],
        "product_dim": [(1, "2", "Ball", "Toys", D("1.00"), D("2.00"), 0, LANDED, LANDED)],
        "sales_fact": [(i, f"s{i}", 20230131, f"r{i}", 1, 1, 3, 0, LANDED) for i in range(LINES)],
        "sales_stg": [(i, f"t{i}", day, f"r{i}", 1, 2, 1, 1, LANDED) for i in range(LINES)]})


@pytest.fixture()
def one_row_a_task(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1)


def tasks(df, column: str) -> set[int]:
    """Numbers of partitions by ``column`` in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"Exchange hashpartitioning\({column}#\d+L?, (\d+)\)", plan)}


def test_baskets(spark, folder, one_row_a_task):
    baskets = jobs.basket_totals(spark, folder)
    assert tasks(baskets, "receipt") == {LINES}
    assert {tuple(r) for r in baskets.collect()} == {(f"r{i}", D("6.00"), 3, 1) for i in range(LINES)}


def test_published_keys(spark, folder, one_row_a_task):
    assert LINES in tasks(jobs.check_published_constraints(spark, folder), "rowKey")


def test_staged_copies(spark, folder, one_row_a_task):
    t = TableFolder(spark, folder)
    assert LINES in tasks(audits.validate_staged_batches({name: t[name] for name in STAGING_TABLES}), "id")


def test_units_are_added_up_before_they_meet_prices(spark, folder, one_row_a_task):
    t = TableFolder(spark, folder)
    found = prices.turnover_at_sale_prices(t["sales_fact"], LINES, prices.price_history(t["product_stg"].limit(0), t["product_dim"]),
                                           t["store_dim"], t["product_dim"], t["calendar_days"])
    assert LINES in tasks(found, "idProduct")
    assert [tuple(r) for r in found.collect()] == [("1", 2023, 1, D("240.00"), D("240.00"))]


def test_only_lines_with_logged_errors_are_judged_again(spark, folder):
    t = TableFolder(spark, folder)
    log = spark.createDataFrame([(1, "factSales_stg", "idProduct", 3, 1, "Invalid data: idProduct does not exist in dimProduct")], TABLES["errors"])
    found = audits.review_errors(log, *(t[name] for name in ("sales_stg", "store_dim", "product_dim", "calendar_days", "sales_fact")))
    assert not [f for f in found.inputFiles() if "sales_stg" in f]
    assert [(r.refId, r.status, r.in_fact) for r in found.collect()] == [(3, "settled", False)]


def test_summary(spark, folder, scratch, one_row_a_task):
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    wh.append("sales_summary", spark.range(LINES).select(
        F.lit(0).alias("loadBatchId"), F.col("id").alias("idStore"), F.col("id").alias("idProduct"), F.lit(20230131).alias("idCalender"),
        F.lit(3).alias("total_units"), F.lit(1).alias("n_lines"), F.lit(0).alias("last_batch")))
    found = summaries.sales_summary(wh)
    assert found.rdd.getNumPartitions() == LINES and found.count() == LINES


def test_a_large_partition_is_written_by_several_tasks(spark, folder, scratch):
    wh, size = jobs.open_warehouse(spark, folder, f"{scratch}/wh"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 80_000, numPartitions=8).select(F.lit(1).alias("part"), F.xxhash64("id").alias("value"))
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        wh.append("values", rows, part="part")
        new = len(wh.table("values").inputFiles())
        wh.append("values", rows, part="part")
    finally:
        spark.conf.set(size, before)
    assert new > 1 and len(wh.table("values").inputFiles()) > new + 1
    assert wh.table("values").count() == 160_000


def test_small_tables_are_joined_without_moving_the_facts(spark, folder, scratch):
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    for name in ("product_dim", "store_dim", "sales_fact"):
        wh.own(name)
    found = jobs.sales_by_business_keys(wh)
    assert tasks(found, "idProduct") == tasks(found, "idStore") == set()
    assert found.where("product_rowKey = '2' AND store_rowKey = '1'").count() == LINES
