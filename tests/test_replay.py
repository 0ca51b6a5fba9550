"""Batches that land in parts, out of order or twice (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators.constraints import ConstraintViolation
from stockroom.plans import publish as pub
from stockroom.schemas import TABLES
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming import sales_stream

from .golden import LANDED, PRODUCTS, SALES, STORES, write_folder


def opened(spark, scratch, overrides=None) -> Warehouse:
    wh = jobs.open_warehouse(spark, write_folder(spark, f"{scratch}/tables", overrides), f"{scratch}/wh")
    pub.publish_products(wh, 1)
    pub.publish_stores(wh, 1)
    return wh


def land(spark, folder, rows) -> None:
    spark.createDataFrame(rows, TABLES["sales_stg"]).coalesce(1).write.mode("append").parquet(folder)


def published(wh) -> tuple[list, list]:
    return (sorted(tuple(r) for r in wh.table("sales_fact").select("rowKey", "unitsSold", "rowBatchId").collect()),
            sorted(tuple(r) for r in wh.table("errors").select("refId", "refColumn", "error").collect()))


def test_a_batch_in_two_files_is_published_whole(spark, scratch):
    first = [r for r in SALES if r[7] == 1]
    parts, once = opened(spark, f"{scratch}/a"), opened(spark, f"{scratch}/b")
    for rows in (first[:1], first[1:]):
        land(spark, f"{scratch}/landed", rows)
        sales_stream.publish_stream(parts, sales_stream.staged_stream(spark, f"{scratch}/landed"), f"{scratch}/progress")
    pub.publish_sales(once, 1)
    assert published(parts) == published(once)
    assert [r[0] for r in published(parts)[0]] == ["s1", "s2", "s3"]


def test_streams_count_batches_in_any_order(spark, scratch):
    day = lambda batch: dt.date(2023, 1, 2) + dt.timedelta(days=7 * (batch - 1))
    lines = [(b, f"k{b}", day(b) - dt.timedelta(days=late), "r", 1, 2, 1, b, LANDED) for b, late in ((30, 0), (10, 50), (15, 57))]
    folder = write_folder(spark, f"{scratch}/tables")
    stream = lambda: sales_stream.staged_stream(spark, f"{scratch}/landed")
    wh = Warehouse(spark, f"{scratch}/wh")
    tables = [spark.createDataFrame([], TABLES[t]) for t in ("store_dim", "product_dim")]
    calendar = spark.read.parquet(os.path.join(folder, "calendar_days.parquet"))
    for line in lines:
        land(spark, f"{scratch}/landed", [line, line])
        sales_stream.count_stream(wh, stream(), "units", sales_stream.units_by_store_day, f"{scratch}/units")
        sales_stream.count_stream(wh, stream(), "counts", lambda rows: sales_stream.error_counts(rows, *tables, calendar), f"{scratch}/counts")
    units = wh.table("units").select("idCalender", "n_lines").collect()
    assert {tuple(r) for r in units} == {(lines[0][2], 1), (lines[1][2], 1)}
    counts = wh.table("counts").select("rowBatchId", "refColumn", "n_errors").collect()
    assert {(r[0], r[2]) for r in counts} == {(10, 1), (15, 1), (30, 1)}


def test_a_line_without_a_key_is_inserted_once(spark, scratch):
    keyless = (1, None, dt.date(2023, 1, 31), "r1", 1, 2, 2)
    wh = opened(spark, scratch, {"sales_stg": [(*keyless, 1, LANDED), (9, *keyless[1:], 2, LANDED)]})
    assert pub.publish_sales(wh, 1).table.count() == 1
    assert pub.publish_sales(wh, 1).table.count() == 0
    with pytest.raises(ConstraintViolation, match="already published by batch 1"):
        pub.publish_sales(wh, 2)


def test_old_facts_without_keys_do_not_stop_a_load(spark, scratch):
    old = [(i, None, 20230131, "r", 1, 1, 1, -i, LANDED) for i in (1, 2, 3)]
    wh = opened(spark, scratch, {"sales_fact": old})
    assert pub.publish_sales(wh, 1).table.count() == 3


def test_a_stopped_write_is_never_read(spark, scratch):
    wh = opened(spark, scratch)
    before = sorted(map(tuple, wh.table("product_dim").collect()))
    broken = wh.stored("product_dim").withColumn("name", F.when(F.col("rowKey") == "3", F.raise_error(F.lit("stopped"))).otherwise("changed"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace_partitions("product_dim", broken)
    assert sorted(map(tuple, wh.table("product_dim").collect())) == before
    with pytest.raises(Exception, match="stopped"):
        wh.append("product_dim", broken)
    assert sorted(map(tuple, wh.table("product_dim").collect())) == before
    pub.publish_sales(Warehouse(spark, wh.root, wh.seed_folder, wh.seeded), 1)
    assert [r[0] for r in published(wh)[0]] == ["s1", "s2", "s3"]
