"""The hand-worked warehouse: publishing, error log and reports in both modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from stockroom import jobs
from stockroom.operators.constraints import ConstraintViolation
from stockroom.plans import publish as pub
from stockroom.plans import reports
from stockroom.plans.reports import Star
from stockroom.schemas import Mode

from .golden import write_folder


@pytest.fixture()
def golden(spark, scratch):
    return write_folder(spark, f"{scratch}/tables")


def publish_everything(spark, folder, root, mode):
    wh = jobs.open_warehouse(spark, folder, root)
    pub.publish_products(wh, 1, mode)
    pub.publish_stores(wh, 1, mode)
    pub.publish_sales(wh, 1, mode)
    pub.publish_inventory(wh, 1, mode)
    return wh


def star(wh):
    return Star(sales=wh.table("sales_fact"), stores=wh.table("store_dim"), products=wh.table("product_dim"),
                calendar=wh.table("calendar_days"), inventory=wh.table("inventory_fact"))


def test_corrected_publish_and_reports(spark, golden, scratch):
    wh = publish_everything(spark, golden, f"{scratch}/wh", Mode.CORRECTED)
    pub.publish_sales(wh, 2)
    pub.publish_inventory(wh, 2)
    products = {r.rowKey: (r.id, r.name, r.category, r.cost, r.price) for r in wh.table("product_dim").collect()}
    assert products == {"2": (1, "Ball", "Toys", D("1.49"), D("2.50")),
                        "3": (2, "Kite", "n/a", D("0.00"), D("10.00")),
                        "4": (3, "n/a", "Games", D("3.00"), D("0.00"))}
    stores = {r.rowKey: (r.name, r.city, r.location) for r in wh.table("store_dim").collect()}
    assert stores == {"1": ("North", "Oslo", "Mall"), "2": ("South", "n/a", "Mall")}
    sales = {r.rowKey: r.unitsSold for r in wh.table("sales_fact").collect()}
    assert sales == {"s1": 2, "s2": 1, "s3": 4}
    stock = {r.rowKey: r.inStock for r in wh.table("inventory_fact").collect()}
    assert stock == {"i1": 10, "i2": 5, "i3": 7, "i5": 4}
    errors = wh.table("errors").collect()
    assert len(errors) == 10
    assert len({r.id for r in errors}) == 10
    by_table = {}
    for r in errors:
        by_table[r.refTable] = by_table.get(r.refTable, 0) + 1
    assert by_table == {"dimProduct_stg": 4, "dimStores_stg": 1, "factSales_stg": 4, "factInventory_stg": 1}

    s = star(wh)
    day = [(r.store_name, r.product_name, r.day, r.turnover, r.costs)
           for r in reports.turnover_and_costs(s, "day").collect()]
    assert day == [("North", "Ball", dt.date(2023, 1, 31), D("5.00"), D("2.98")),
                   ("North", "Kite", dt.date(2023, 1, 31), D("10.00"), D("0.00")),
                   ("South", "Kite", dt.date(2023, 2, 1), D("40.00"), D("0.00"))]
    units = [(r.store_name, r.product_name, r.total_units_sold) for r in reports.units_sold(s, "day").collect()]
    assert units == [("North", "Ball", 2), ("North", "Kite", 1), ("South", "Kite", 4)]
    baskets = sorted(tuple(r) for r in reports.basket_totals(s).collect())
    assert baskets == [("r1", D("15.00"), 3, 2), ("r2", D("40.00"), 4, 1)]
    avg = reports.basket_averages(s).first()
    assert (avg.avg_turnover, avg.avg_price_per_item, avg.avg_items_per_basket) == (27.5, 7.5, 3.5)
    stock_report = [tuple(r) for r in reports.stock_by_store_product(s).collect()]
    assert stock_report == [("North", "Ball", 14), ("North", "Kite", 7), ("South", "Kite", 5)]


def test_replaying_a_batch_adds_nothing(spark, golden, scratch):
    wh = publish_everything(spark, golden, f"{scratch}/wh", Mode.CORRECTED)
    facts_before = wh.table("sales_fact").count()
    errors_before = wh.table("errors").count()
    again = pub.publish_sales(wh, 1)
    assert again.table.count() == 0
    assert again.errors.count() == 0
    assert wh.table("sales_fact").count() == facts_before
    assert wh.table("errors").count() == errors_before


def test_ids_and_created_time_survive_an_upsert(spark, golden, scratch):
    wh = publish_everything(spark, golden, f"{scratch}/wh", Mode.CORRECTED)
    before = {r.rowKey: (r.id, r.rowCreated) for r in wh.table("product_dim").collect()}
    pub.publish_products(wh, 1)
    after = {r.rowKey: (r.id, r.rowCreated) for r in wh.table("product_dim").collect()}
    assert before == after


def test_literal_publish_and_reports(spark, golden, scratch):
    wh = publish_everything(spark, golden, f"{scratch}/wh", Mode.LITERAL)
    products = {r.rowKey: (r.name, r.category, r.cost, r.price) for r in wh.table("product_dim").collect()}
    assert products == {"2": ("Ball", "Toys", D("1"), D("3")), "3": ("Kite", "n/a", D("0"), D("10")),
                        "4": ("n/a", "Games", D("3"), D("0"))}
    assert {(r.name, r.city, r.location) for r in wh.table("store_dim").collect()} == {("Mall", "Mall", "Mall")}
    assert {r.rowKey for r in wh.table("sales_fact").collect()} == {"s1", "s2", "s3"}
    with pytest.raises(ConstraintViolation):
        pub.publish_sales(wh, 2, Mode.LITERAL)
    logged = sorted(r.refId for r in wh.table("errors").collect())
    assert logged == [4, 8]
    assert {r.rowKey for r in wh.table("sales_fact").collect()} == {"s1", "s2", "s3"}

    s = star(wh)
    day = [(r.store_name, r.product_name, r.day, r.total_units_sold)
           for r in reports.units_sold(s, "day", Mode.LITERAL).collect()]
    assert day == [("Mall", "Ball", dt.date(2023, 2, 1), 4), ("Mall", "Ball", dt.date(2023, 1, 31), 1)]
    money = sorted((r.day, r.turnover, r.costs) for r in reports.turnover_and_costs(s, "day", Mode.LITERAL).collect())
    assert money == [(dt.date(2023, 1, 31), D("3"), D("1")), (dt.date(2023, 2, 1), D("12"), D("4"))]
    avg = reports.basket_averages(s, Mode.LITERAL).first()
    assert (avg.avg_turnover, avg.avg_price_per_item, avg.avg_items_per_basket) == (D("7.5"), D("3.0"), 2)


def test_literal_republish_logs_again(spark, golden, scratch):
    wh = publish_everything(spark, golden, f"{scratch}/wh", Mode.LITERAL)
    first = wh.table("errors").count()
    pub.publish_sales(wh, 1, Mode.LITERAL)
    assert wh.table("errors").count() == 2 * first


def test_no_sales_gives_empty_reports(spark, golden, scratch):
    wh = jobs.open_warehouse(spark, golden, f"{scratch}/wh")
    s = star(wh)
    assert reports.units_sold(s).count() == 0
    avg = reports.basket_averages(s).first()
    assert (avg.avg_turnover, avg.avg_price_per_item, avg.avg_items_per_basket) == (None, None, None)


def test_purge_removes_one_batch_only(spark, golden, scratch):
    wh = jobs.open_warehouse(spark, golden, f"{scratch}/wh")
    pub.purge(wh, "sales_stg", 2)
    assert sorted(r.id for r in wh.table("sales_stg").collect()) == [1, 2, 3, 4, 5, 6]
    pub.purge(wh, "sales_stg", 77)
    assert wh.table("sales_stg").count() == 6
    assert wh.table("inventory_stg").count() == 6


def test_publish_all_purges_and_publishes(spark, golden, scratch):
    wh = jobs.open_warehouse(spark, golden, f"{scratch}/wh")
    assert jobs.publish_all(wh) == [1, 2]
    assert wh.table("sales_stg").count() == 0
    out = {r.rowKey: (r.store_rowKey, r.product_rowKey, r.unitsSold) for r in jobs.sales_by_business_keys(wh).collect()}
    assert out == {"s1": ("1", "2", 2), "s2": ("1", "3", 1), "s3": ("2", "3", 4)}
