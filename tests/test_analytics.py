"""Sketches, basket mining and the error stream against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

from stockroom import jobs
from stockroom.streaming import sales_stream

from .golden import LANDED, write_folder


def test_error_stream_equals_error_lists(spark, sf001, scratch):
    streamed = {(r.refRowBatchId, r.refColumn, r.error): r.n_errors
                for r in sales_stream.streaming_error_counts(spark, sf001, f"{scratch}/s").collect()}
    batch = Counter((r.refRowBatchId, r.refColumn, r.error) for r in jobs.errors_sales(spark, sf001).collect())
    assert streamed == dict(batch)


def made_up_sales(spark, scratch, lines, products=((1, "Toys"), (2, "toys"), (3, "Games")), **tables):
    """A table folder with sales of (date, store, product, units, receipt), and the rows of other tables."""
    sales = [(i, f"k{i}", int(f"{day:%Y%m%d}"), receipt, store, product, units, 1, LANDED)
             for i, (day, store, product, units, receipt) in enumerate(lines)]
    dims = [(i, str(i), f"p{i}", category, Decimal(1), Decimal(2), 1, LANDED, LANDED) for i, category in products]
    return write_folder(spark, f"{scratch}/tables", {"sales_fact": sales, "product_dim": dims, **tables})


def test_cube_tells_a_missing_category_from_a_subtotal(spark, scratch):
    lines = [(dt.date(2023, 1, 2), 1, 1, 2, "a"), (dt.date(2023, 2, 1), 1, 2, 3, "b")]
    folder = made_up_sales(spark, scratch, lines, [(1, "Toys"), (2, None)], store_dim=[(1, "1", "s", "Town", "here", 1, LANDED, LANDED)])
    rows = jobs.sales_cube(spark, folder).collect()
    top = {(r.goods, r.category): (r.total_units, r.turnover) for r in rows if (r.period, r.place) == ("all", "all")}
    assert top == {("all", None): (5, 10), ("category", None): (3, 6), ("category", "Toys"): (2, 4)}
    assert {sum(r.total_units for r in rows if (r.period, r.place, r.goods) == level)
            for level in itertools.product(("all", "year", "month"), ("all", "city", "store"), ("all", "category"))} == {5}
    assert jobs.sales_cube(spark, made_up_sales(spark, f"{scratch}/none", [])).count() == 0
