"""Keys, lookups, calendar and streams on small hand-built inputs (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.functions.columns import business_number, utf16_length
from stockroom.operators import keys
from stockroom.operators.lookup import lookup_surrogate_key
from stockroom.plans import publish as pub
from stockroom.plans.calendar import build_calendar, check_calendar
from stockroom.schemas import SALES_STG
from stockroom.streaming import sales_stream

from .golden import LANDED, write_folder


def test_surrogate_keys_follow_code_point_order(spark):
    df = spark.createDataFrame([("S",), ("1",), (" 1",), ("00",)], "rowKey string").repartition(3)
    out = {r.rowKey: r.id for r in keys.assign_surrogate_keys(df, ["rowKey"], 10).collect()}
    assert out == {" 1": 11, "00": 12, "1": 13, "S": 14}


def test_numbering_ignores_partitioning(spark):
    df = spark.range(5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("rowKey"))
    small = {r.rowKey: r.id for r in keys.assign_surrogate_keys(df, ["rowKey"], 100).collect()}
    big = {r.rowKey: r.id for r in keys.assign_surrogate_keys(df.repartition(11), ["rowKey"], 100, partitions=5)
           .collect()}
    assert small == big
    assert sorted(big.values()) == list(range(101, 5101))
    assert big["k00000"] == 101 and big["k04999"] == 5100


def test_business_number_and_utf16_width(spark):
    df = spark.createDataFrame([(" 007 ",), ("SKU-7",), ("7.0",), ("+7",), (None,)], "k string")
    assert [r[0] for r in df.select(business_number("k")).collect()] == [7, None, None, 7, None]
    widths = spark.createDataFrame([("a\U0001F600b",)], "s string").select(utf16_length("s")).first()[0]
    assert widths == 4


def test_shared_business_number_fails_the_lookup(spark):
    dim = spark.createDataFrame([(1, "7"), (2, "007"), (3, "x7")], "id bigint, rowKey string")
    facts = spark.createDataFrame([(7,), (8,)], "idProduct int")
    with pytest.raises(Exception, match="more than one"):
        lookup_surrogate_key(facts, dim, "idProduct", "product_id", "product").collect()
    unused = spark.createDataFrame([(8,)], "idProduct int")
    assert lookup_surrogate_key(unused, dim, "idProduct", "product_id", "product").first().product_id is None


def test_calendar_definition(spark):
    cal = build_calendar(spark, dt.date(2022, 12, 31), dt.date(2023, 1, 2))
    rows = {r.date: (r.datekey, r.year, r.week, r.yearWeek, r.monthName, r.YYYY_MM) for r in cal.collect()}
    assert rows[dt.date(2023, 1, 1)] == (20230101, 2023, 52, "2022-52", "January", "2023-01")
    assert rows[dt.date(2023, 1, 2)][3] == "2023-01"
    assert check_calendar(cal).count() == 0
    doubled = cal.unionByName(cal.where(F.col("date") == dt.date(2023, 1, 1)))
    assert [r.column for r in check_calendar(doubled).collect()] == ["date"]


def test_stream_publish_survives_a_restart(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables")
    landing = f"{scratch}/landing"
    staged = spark.read.parquet(os.path.join(folder, "sales_stg.parquet"))
    staged.where("rowBatchId = 1").coalesce(1).write.mode("append").parquet(landing)
    root = f"{scratch}/wh"
    wh = jobs.open_warehouse(spark, folder, root)
    pub.publish_products(wh, 1)
    pub.publish_stores(wh, 1)
    checkpoint = f"{root}/_streams/publish"
    stream = sales_stream.staged_stream(spark, landing, SALES_STG)
    sales_stream.publish_stream(wh, stream, checkpoint)
    assert {r.rowKey for r in wh.table("sales_fact").collect()} == {"s1", "s2", "s3"}
    staged.where("rowBatchId = 2").coalesce(1).write.mode("append").parquet(landing)
    restarted = jobs.open_warehouse(spark, folder, root)
    sales_stream.publish_stream(restarted, sales_stream.staged_stream(spark, landing, SALES_STG), checkpoint)
    facts = restarted.table("sales_fact").collect()
    assert sorted(r.rowKey for r in facts) == ["s1", "s2", "s3"]
    errors = restarted.table("errors").where("refTable = 'factSales_stg'").collect()
    assert len(errors) == len({(r.refTable, r.refColumn, r.refId, r.refRowBatchId) for r in errors}) == 4


def test_units_stream_drops_late_lines_and_copies(spark, scratch):
    first_day = dt.date(2023, 3, 6)  # batch 10 covers the week from this day
    rows = [(1, "a", first_day, "r", 5, 1, 2, 10, LANDED), (1, "a", first_day, "r", 5, 1, 2, 10, LANDED),
            (2, "b", first_day - dt.timedelta(days=56), "r", 5, 1, 3, 10, LANDED),
            (3, "c", first_day - dt.timedelta(days=57), "r", 5, 1, 4, 10, LANDED),
            (4, "d", dt.date(2099, 1, 1), "r", 5, 1, 1, 10, LANDED)]
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, SALES_STG).coalesce(1).write.parquet(f"{folder}/sales_stg.parquet")
    out = {(r.idCalender, r.total_units, r.n_lines)
           for r in sales_stream.streaming_units_by_store_day(spark, folder, f"{scratch}/s").collect()}
    assert out == {(first_day, 2, 1), (first_day - dt.timedelta(days=56), 3, 1), (dt.date(2099, 1, 1), 1, 1)}
