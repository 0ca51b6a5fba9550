"""Loads over several batches, what they leave behind, and the audits around them, worked by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators.constraints import ConstraintViolation, repeated_new_keys
from stockroom.plans import publish as pub
from stockroom.plans import reports, summaries
from stockroom.plans.reports import Star
from stockroom.sources.warehouse import key_part

from .golden import LANDED, PRODUCTS, SALES, write_folder

DAY = dt.date(2023, 2, 1)
STORE_DIM = [(1, "1", "North", "Oslo", "Mall", 0, LANDED, LANDED), (2, "2", "South", "Bergen", "Mall", 0, LANDED, LANDED)]
PRODUCT_DIM = [(1, "2", "Ball", "Toys", D("1.00"), D("2.00"), 0, LANDED, LANDED), (2, "3", "Kite", "Toys", D("1.00"), D("10.00"), 0, LANDED, LANDED)]
FACTS = [(100, "s2", 20230131, "r0", 1, 1, 3, 0, LANDED)]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    return write_folder(spark, f"{tempfile.mkdtemp(prefix='stockroom-loads-')}/tables", {
        "store_dim": STORE_DIM, "product_dim": PRODUCT_DIM, "sales_fact": FACTS,
        # s1 comes again in batches 2 and 3; s9 sells a product that only batch 3 brings.
        "product_stg": PRODUCTS + [(9, "8", "Top", "Toys", D("1.00"), D("5.00"), 3, LANDED)],
        "sales_stg": SALES + [(9, "s1", DAY, "r9", 2, 2, 7, 3, LANDED), (10, "s9", DAY, "r9", 1, 8, 1, 1, LANDED), (11, None, DAY, "r9", 1, 2, 1, 1, LANDED)]})


def rows(df, *columns) -> set:
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


# ------------------------------------------------------------------------------- loads
def test_summary_follows_each_load(spark, folder, scratch):
    found = jobs.refresh_sales_summary(spark, folder, f"{scratch}/wh")
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    assert rows(found) == {(1, 1, 20230131, 5, 2, 1), (2, 2, 20230201, 4, 1, 1)}
    # The same reports come from the summary as from the facts, also after a price change.
    pub.publish(wh, [1], ("product_stg",))
    star = {sales: Star(sales=table, stores=wh.table("store_dim"), products=wh.table("product_dim"), calendar=wh.table("calendar_days"))
            for sales, table in (("facts", wh.table("sales_fact")), ("summary", summaries.summarised_sales(wh)))}
    for report in (reports.units_sold, reports.turnover_and_costs):
        assert rows(report(star["summary"], "day")) == rows(report(star["facts"], "day")) != set()
    summaries.refresh_summary(wh, [1, 2])
    assert rows(summaries.sales_summary(wh)) == rows(found)
    read = wh.stored("sales_fact").where(F.col("loadBatchId").isin([3]))
    assert not any("loadBatchId=1" in f for f in read.inputFiles())


def test_a_withdrawn_batch_leaves_no_trace(spark, folder, scratch):
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    pub.publish(wh, [1, 2, 3], ("sales_stg",), keyless=False)
    assert rows(wh.table("sales_fact"), "rowKey", "unitsSold", "rowBatchId") == {("s2", 3, 0), ("s1", 2, 1), ("s3", 4, 1)}
    pub.withdraw_sales(wh, 77)
    for _ in range(2):
        pub.withdraw_sales(wh, 1)
        assert rows(wh.table("sales_fact"), "rowKey", "unitsSold", "rowBatchId") == {("s2", 3, 0), ("s1", 50, 2)}
        assert rows(wh.table("errors"), "refRowBatchId", "refId") == {(2, 8)}
    jobs.publish_all(wh, tables=("sales_stg",))
    assert rows(wh.table("sales_fact"), "rowKey", "unitsSold", "rowBatchId") == {("s2", 3, 0), ("s1", 50, 2)}


def test_late_products_let_rejected_sales_in(spark, folder):
    keyed = jobs.republish_late_sales(spark, folder).where("rowKey IS NOT NULL")
    assert rows(keyed, "rowKey", "idProduct", "rowBatchId") == {("s1", 1, 1), ("s3", 2, 1), ("s9", 4, 1)}


def test_logged_errors_settle_once_their_product_has_come(spark, folder):
    found = rows(jobs.review_error_log(spark, folder), "refId", "refColumn", "status", "in_fact")
    assert found == {(4, "idProduct", "open", False), (5, "idStore", "open", False), (6, "idCalender", "open", False),
                     (8, "unitsSold", "open", False), (10, "idProduct", "settled", True)}


def test_a_failing_batch_stops_the_run_there(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables", {"store_dim": STORE_DIM, "product_dim": PRODUCT_DIM, "sales_stg": SALES + [
        (20, "s7", DAY, "r9", 1, 2, 1, 2, LANDED), (21, "s21", DAY, "r9", 1, 2, 1, 3, LANDED)]})
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    with pytest.raises(ConstraintViolation, match="batch 2.*s7.* on 2 rows"):
        jobs.publish_all(wh)
    assert rows(wh.table("sales_fact"), "rowKey") == {("s1",), ("s2",), ("s3",)}
    left = {t: {r[0] for r in wh.table(t).select("rowBatchId").collect()} for t in ("product_stg", "inventory_stg", "sales_stg")}
    assert left == {"product_stg": set(), "inventory_stg": {2}, "sales_stg": {2, 3}}
    assert wh.table("errors").where("refRowBatchId > 1").isEmpty()


def test_small_loads_touch_little(spark, folder, scratch):
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    pub.publish_products(wh, 1)
    pub.publish_sales(wh, 2)
    before = {f for f in wh.stored("product_dim").inputFiles()}
    pub.publish_products(wh, 3)
    touched = spark.createDataFrame([("8",)], "rowKey string").select(key_part("rowKey")).first()[0]
    assert {f for f in wh.stored("product_dim").inputFiles() if f not in before} == {f for f in wh.stored("product_dim").inputFiles() if f"keyPart={touched}/" in f}
    # History is compared with new keys where it lies.
    new = spark.createDataFrame([("s1",)], "rowKey string").hint("merge")
    plan = new.join(wh.stored("sales_fact").select("rowKey"), "rowKey", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    pub.purge(wh, "sales_stg", 2)
    assert not os.path.exists(f"{wh.root}/sales_stg/rowBatchId=2") and os.path.exists(f"{wh.root}/sales_stg/rowBatchId=1")


def test_a_repeated_key_of_a_new_batch_is_found(spark, folder, scratch):
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    pub.publish_sales(wh, 2)
    batch = wh.stored("sales_fact").where("loadBatchId = 2")
    assert repeated_new_keys(wh.stored("sales_fact"), batch).isEmpty()
    wh.append("sales_fact", batch.withColumn("id", F.lit(999)))
    assert rows(repeated_new_keys(wh.stored("sales_fact"), wh.stored("sales_fact").where("id = 999"))) == {("s1", 2)}


def test_calendar_goes_on_into_the_next_year(spark, folder, scratch):
    extended = jobs.extend_calendar(spark, folder, dt.date(2023, 12, 30), dt.date(2024, 1, 2), f"{scratch}/wh")
    assert extended.count() == 367
    assert rows(extended.where("year = 2024"), "datekey", "monthName", "week", "yearWeek") == {
        (20240101, "January", 1, "2024-01"), (20240102, "January", 1, "2024-01")}
    assert jobs.extend_calendar(spark, folder, dt.date(2023, 12, 30), dt.date(2024, 1, 2), f"{scratch}/wh").count() == 367


# ------------------------------------------------------------------------------ audits
def test_error_log_takes_each_entry_once(spark, folder):
    log = jobs.error_log_append(spark, folder, [1, 2, 1]).collect()
    assert sorted((r.refRowBatchId, r.refId, r.refColumn) for r in log) == [
        (1, 4, "idProduct"), (1, 5, "idStore"), (1, 6, "idCalender"), (1, 10, "idProduct"), (2, 8, "unitsSold")]
    assert sorted(r.id for r in log) == [1, 2, 3, 4, 5] and {r.id for r in log if r.refRowBatchId == 2} == {5}


def test_error_summary_counts_by_rule_and_batch(spark, folder):
    found = rows(jobs.error_summary(spark, folder), "refTable", "refColumn", "refRowBatchId", "n_errors", "n_staged_rows")
    assert found == {
        *(("dimProduct_stg", c, 1, 1, 3) for c in ("cost", "price", "name", "category")), ("dimStores_stg", "city", 1, 1, 2),
        ("factSales_stg", "idProduct", 1, 2, 8), ("factSales_stg", "idStore", 1, 1, 8), ("factSales_stg", "idCalender", 1, 1, 8),
        ("factSales_stg", "unitsSold", 2, 1, 2), ("factInventory_stg", "idStore", 1, 1, 4)}


def test_resent_keys_and_price_changes(spark, folder):
    assert rows(jobs.resent_sales_keys(spark, folder)) == {
        (2, "s2", 1, "published", 0, True), (7, "s1", 2, "staged", 1, True), (9, "s1", 3, "staged", 1, True)}
    assert rows(jobs.price_changes(spark, folder), "rowKey", "rowBatchId", "old_cost", "new_cost", "old_price", "new_price") == {
        ("2", 1, D("1.00"), D("1.49"), D("2.00"), D("2.50")), ("3", 1, D("1.00"), D("0.00"), D("10.00"), D("10.00"))}
    assert rows(jobs.turnover_restatement(spark, folder)) == {(1, "2", D("6.00"), D("7.50"), D("1.50"))}


def test_broken_constraints_are_listed_and_held_back(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables", {
        "store_dim": [*STORE_DIM, (3, " 01", "West", "Oslo", "Mall", 0, LANDED, LANDED)], "product_dim": [*PRODUCT_DIM, (2, "SKU-7", None, None, D(1), D(1), 0, LANDED, LANDED)],
        "sales_fact": FACTS + [(101, "s2", 20230131, "r0", 1, 1, None, 0, LANDED)],
        "sales_stg": [*SALES[1:3], SALES[1], (30, "s3", DAY, "r9", 2, 2, 1, 1, LANDED), (31, "s31", DAY, "r" * 19 + "😀", 2, 2, 1, 1, LANDED)]})
    assert rows(jobs.check_published_constraints(spark, folder)) == {
        ("product_dim", "id", "duplicate", "2", 2), ("sales_fact", "rowKey", "duplicate", "s2", 2), ("sales_fact", "unitsSold", "null", None, 1)}
    problems = rows(jobs.business_key_problems(spark, folder), "entity", "rowKey", "number")
    assert {("store", "1", 1), ("store", " 01", 1), ("product", "SKU-7", None)} <= problems
    found = jobs.validate_staged_batches(spark, folder, f"{scratch}/wh")
    assert rows(found.where("table = 'sales_stg'"), "id", "column", "rule") == {
        (2, None, "repeated row"), (3, "rowKey", "duplicate key"), (30, "rowKey", "duplicate key"), (31, "receipt", "too long")}
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    assert {r[0] for r in pub.publishable(wh, "sales_stg").select("id").collect()} == {2}


# -------------------------------------------------------------------------- deliveries
def test_deliveries_go_all_the_way(spark, scratch):
    sale = ("2023-02-01", "r9", "1", "2", "3")
    sales = [(1, "new", *sale, 1), (2, "new", *sale, 2), (3, None, *sale, 1), (4, "bad", "2023-02-30", *sale[1:], 1), (5, "s2", *sale, 3),
             (6, "gone", *sale[:3], "99", "1", 1), (7, "next", "2026-12-31", *sale[1:], 3), (8, "s1", *sale, 1), (9, "twin", *sale[:3], "8", "1", 3)]
    products = [(1, "8", "Top", "Toys", "1", "5", 2), (2, "08", "Top", "Toys", "1", "6", 3), (3, None, "Top", "Toys", "1", "6", 3), (4, "8", "Top", "Toys", "1", "7", 3)]
    folder = write_folder(spark, f"{scratch}/tables", {"store_dim": STORE_DIM, "product_dim": PRODUCT_DIM, "sales_fact": FACTS})
    spark.createDataFrame(sales, "line_id long, rowKey string, idCalender string, receipt string, idStore string, idProduct string, unitsSold string, rowBatchId int").write.parquet(f"{folder}/sales_raw.parquet")
    spark.createDataFrame(products, "line_id long, rowKey string, name string, category string, cost string, price string, rowBatchId int").write.parquet(f"{folder}/product_raw.parquet")
    outcomes = {r.line_id: r.outcome for r in jobs.load_deliveries(spark, folder, f"{scratch}/wh").collect()}
    assert outcomes == {1: "inserted", 2: "known key", 3: "refused", 4: "refused", 5: "known key", 6: "rejected", 7: "inserted", 8: "refused", 9: "inserted"}
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    assert wh.table("product_dim").where("name = 'Top'").select("rowKey", "price").collect() == [("8", D("7.00"))]
    facts = wh.table("sales_fact").count()
    assert wh.table("sales_stg").isEmpty()
    jobs.load_deliveries(spark, folder, f"{scratch}/wh")
    assert wh.table("sales_fact").count() == facts
