"""A small hand-built warehouse worked out by hand, written as a table folder.

All names, keys and values are made up for the tests.  The calendar covers 2023;
products '2', '3', '4' get ids 1, 2, 3, so facts (which hold ids) and business
keys differ, which the literal reports expose.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from stockroom.plans.calendar import build_calendar
from stockroom.schemas import TABLES

LANDED = dt.datetime(2023, 3, 6, 2, 0, 0)


def _stg(rows, batch_col_last=True):
    return [r + (LANDED,) for r in rows]


PRODUCTS = _stg([
    (1, "2", "Ball", "Toys", D("1.49"), D("2.50"), 1),
    (2, "3", "Kite", None, D("-1.00"), D("10.00"), 1),
    (3, "4", None, "Games", D("3.00"), None, 1),
])
STORES = _stg([
    (1, "1", "North", "Oslo", "Mall", 1),
    (2, "2", "South", None, "Mall", 1),
])
SALES = _stg([
    (1, "s1", dt.date(2023, 1, 31), "r1", 1, 2, 2, 1),
    (2, "s2", dt.date(2023, 1, 31), "r1", 1, 3, 1, 1),
    (3, "s3", dt.date(2023, 2, 1), "r2", 2, 3, 4, 1),
    (4, "s4", dt.date(2023, 2, 1), "r3", 1, 99, 1, 1),
    (5, "s5", dt.date(2023, 2, 1), "r4", 9, 2, 1, 1),
    (6, "s6", dt.date(2030, 1, 1), "r5", 1, 2, 1, 1),
    (7, "s1", dt.date(2023, 1, 31), "r1", 1, 2, 50, 2),
    (8, "s7", dt.date(2023, 2, 2), "r6", 1, 2, None, 2),
])
INVENTORY = _stg([
    (1, "i1", 1, 2, 10, 1),
    (2, "i2", 2, 3, 5, 1),
    (3, "i3", 1, 3, 7, 1),
    (4, "i4", 9, 2, 1, 1),
    (5, "i1", 1, 2, 99, 2),
    (6, "i5", 1, 2, 4, 2),
])


def write_folder(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write the golden tables (or ``overrides`` per table) as a table folder."""
    rows = {"product_stg": PRODUCTS, "store_stg": STORES, "sales_stg": SALES, "inventory_stg": INVENTORY,
            "product_dim": [], "store_dim": [], "sales_fact": [], "inventory_fact": []}
    rows.update(overrides or {})
    for name, data in rows.items():
        df = data if not isinstance(data, list) else spark.createDataFrame(data, TABLES[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    cal = (overrides or {}).get("calendar_days")
    if cal is None:
        cal = build_calendar(spark, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
        cal.coalesce(1).write.parquet(os.path.join(folder, "calendar_days.parquet"))
    return folder
