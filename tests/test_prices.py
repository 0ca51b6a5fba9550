"""Prices over time and publishing several batches, worked by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from stockroom import jobs
from stockroom.operators.constraints import ConstraintViolation
from stockroom.plans import prices
from stockroom.schemas import TABLES

from .golden import LANDED, PRODUCTS, SALES, write_folder

STORE_DIM = [(1, "1", "North", "Oslo", "Mall", 0, LANDED, LANDED), (2, "2", "South", "Bergen", "Mall", 0, LANDED, LANDED)]
TOP = (7, "8", "Top", "Toys", D("1.00"), D("5.00"), 0, LANDED, LANDED)


def test_sales_keep_the_price_they_were_loaded_at(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables", {
        "product_dim": [TOP], "store_dim": STORE_DIM,
        "product_stg": PRODUCTS + [(4, "8", "Top", "Toys", D("1.00"), D("6.00"), 1, LANDED), (5, "2", "Ball", "Toys", D("1.49"), D("3.00"), 2, LANDED)],
        "sales_stg": SALES + [(9, "s8", dt.date(2023, 2, 2), "r7", 1, 2, 1, 2, LANDED)],
        "sales_fact": [(100, "old", 20230131, "r0", 1, 7, 3, 0, LANDED)]})
    history = jobs.price_history(spark, folder)
    assert sorted(map(tuple, history.collect())) == [
        ("2", 1, D("2.50"), 1, 2), ("2", 2, D("3.00"), 2, None), ("3", 1, D("10.00"), 1, None),
        ("4", 1, D("0.00"), 1, None), ("8", 1, D("5.00"), 0, 1), ("8", 2, D("6.00"), 1, None)]
    assert sorted(map(tuple, jobs.turnover_at_sale_prices(spark, folder).collect())) == [
        ("1", 2023, 1, D("30.00"), D("34.00")), ("1", 2023, 2, D("3.00"), D("3.00")), ("2", 2023, 2, D("40.00"), D("40.00"))]


def test_price_history_refuses_two_rows_of_one_key(spark):
    rows = spark.createDataFrame([PRODUCTS[0], (9, *PRODUCTS[0][1:])], TABLES["product_stg"])
    with pytest.raises(ConstraintViolation):
        prices.price_history(rows, spark.createDataFrame([], TABLES["product_dim"]))


def test_a_line_in_several_batches_is_inserted_from_the_first(spark, scratch):
    products = [(1, "2", "Ball", "Toys", D("1.49"), D("2.50"), 0, LANDED, LANDED), (2, "3", "Kite", "Toys", D("1.00"), D("10.00"), 0, LANDED, LANDED)]
    folder = write_folder(spark, f"{scratch}/tables", {"product_dim": products, "store_dim": STORE_DIM})
    inserted = jobs.publish_sales_batches(spark, folder, [2, 1, 2, 77])
    assert sorted((r.rowKey, r.unitsSold, r.rowBatchId) for r in inserted.collect()) == [("s1", 50, 2), ("s2", 1, 1), ("s3", 4, 1)]
    assert jobs.publish_sales_batches(spark, folder, []).isEmpty()


def test_abc_classes_at_their_bounds(spark, scratch):
    jobs.checkpoint_root(spark)
    products = spark.createDataFrame([(i, D("1.00")) for i in range(1, 6)], "id long, price decimal(18,2)")
    sales = spark.createDataFrame([(1, 15), (2, 80), (3, 5), (4, -3)], "idProduct long, unitsSold short")
    found = {r.idProduct: (r.turnover, r.cumulative_share, r["class"]) for r in prices.product_abc_classes(sales, products).collect()}
    assert found == {2: (D("80.00"), 0.8, "A"), 1: (D("15.00"), 0.95, "B"), 3: (D("5.00"), 1.0, "C"),
                     4: (D("-3.00"), None, "C"), 5: (D("0.00"), None, "C")}
