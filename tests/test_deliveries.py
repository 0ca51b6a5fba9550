"""Loading text deliveries into staging (all lines are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from stockroom import jobs
from stockroom.plans import deliveries

from .golden import write_folder

SALES = "line_id long, rowKey string, idCalender string, receipt string, idStore string, idProduct string, unitsSold string, rowBatchId int"
PRODUCTS = "line_id long, rowKey string, name string, category string, cost string, price string, rowBatchId int"


def test_values_that_do_not_fit_are_listed(spark):
    good = ("k", "Name", "Toys", " 12.340 ", "+0005", 1)
    bad = {"cost": ["12.345", "1,5", "", "1e3", "1.2.3", ".", "1" * 17], "category": ["😀" * 26], "rowKey": ["k" * 201]}
    columns = ["rowKey", "name", "category", "cost", "price", "rowBatchId"]
    rows = [(0, *good)] + [(i, *(v if c == column else g for c, g in zip(columns, good)))
                           for i, (column, v) in enumerate(((c, v) for c, vs in bad.items() for v in vs), 1)]
    found = deliveries.type_errors(spark.createDataFrame(rows, PRODUCTS), "product_stg").collect()
    assert sorted((r["column"], r["value"]) for r in found) == sorted((c, v) for c, vs in bad.items() for v in vs)


def test_lines_are_staged_once_and_can_be_published(spark, scratch):
    good = ("2023-02-01", "r9", "1", "2", " +3 ", 1)
    sales = [(5, "new", *good), (4, "new", *good), (6, None, *good), (7, None, *good), (8, "s1", *good), (9, "New", *good),
             (10, "d", "2023-02-30", *good[1:]), (11, "u", *good[:4], "40000", 1), (12, "z", "2023-02-01", "", None, "007", "-2", 1)]
    folder = write_folder(spark, f"{scratch}/tables")
    spark.createDataFrame(sales, SALES).write.parquet(f"{folder}/sales_raw.parquet")
    spark.createDataFrame([(1, "8", "Top", "Toys", "1", "2.5", 1)], PRODUCTS).write.parquet(f"{folder}/product_raw.parquet")
    staged = {r["line_id"]: r for r in jobs.stage_deliveries(spark, folder, f"{scratch}/wh").collect()}
    assert set(staged) == {4, 6, 9, 12}
    assert (staged[4]["idCalender"], staged[4]["unitsSold"], staged[12]["idProduct"]) == (dt.date(2023, 2, 1), 3, 7)
    wh = jobs.open_warehouse(spark, folder, f"{scratch}/wh")
    assert wh.table("sales_stg_refused").count() == 5
    assert wh.table("product_stg").where("name = 'Top'").count() == 1
    ids = [r[0] for r in wh.table("sales_stg").select("id").collect()]
    assert len(ids) == len(set(ids)) == 12
    assert jobs.stage_deliveries(spark, folder, f"{scratch}/wh").count() == 0
