"""Runnable jobs: each takes a Spark session and a table folder and returns a DataFrame.

A table folder holds the warehouse as the loader finds it, one Parquet table per
name (``product_stg.parquet``, ``sales_fact.parquet``, ...).  Jobs that publish
open a new warehouse in the session's shared working folder whose tables start
as the folder's tables, read in place, and write every change there; the folder
itself is never modified.

Batch parameters default to what a scheduled run does: audits judge every staged
batch, and a single publish takes the oldest staged batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.staging import staged_batch_ids
from .plans import audits, deliveries, prices, reports, summaries
from .plans import calendar as cal
from .plans import publish as pub
from .plans.reports import Star
from .schemas import STAGING_TABLES, Mode
from .session import checkpoint_root, fresh_folder
from .sources.tables import TableFolder
from .sources.warehouse import Warehouse

SEEDED = ("product_stg", "store_stg", "sales_stg", "inventory_stg", "product_dim", "store_dim",
          "calendar_days", "sales_fact", "inventory_fact")


def _star(t: TableFolder) -> Star:
    return Star(sales=t["sales_fact"], stores=t["store_dim"], products=t["product_dim"],
                calendar=t["calendar_days"], inventory=t["inventory_fact"])


def open_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """A warehouse whose tables start as those of ``folder``; changes go to ``root``
    (by default a new folder under the session's shared working folder)."""
    return Warehouse(spark, root or fresh_folder(spark, "warehouse"), folder, SEEDED)


def _first_batch(df: DataFrame) -> int:
    return int(df.agg(F.min("rowBatchId")).first()[0])


# ----------------------------------------------------------------------- reports
def units_sold_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_sold(_star(TableFolder(spark, folder)), "day")


def units_sold_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_sold(_star(TableFolder(spark, folder)), "week")


def units_sold_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_sold(_star(TableFolder(spark, folder)), "month")


def units_sold_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_sold(_star(TableFolder(spark, folder)), "year")


def units_sold_by_day_literal(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_sold(_star(TableFolder(spark, folder)), "day", Mode.LITERAL)


def turnover_and_costs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_and_costs(_star(TableFolder(spark, folder)), "day")


def turnover_and_costs_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_and_costs(_star(TableFolder(spark, folder)), "week")


def turnover_and_costs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_and_costs(_star(TableFolder(spark, folder)), "month")


def turnover_and_costs_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_and_costs(_star(TableFolder(spark, folder)), "year")


def gross_margin_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gross_margin_by_store_month(_star(TableFolder(spark, folder)))


def top_products_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_turnover(_star(TableFolder(spark, folder)))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_cube(_star(TableFolder(spark, folder)))


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_star(_star(TableFolder(spark, folder)))


def basket_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_totals(_star(TableFolder(spark, folder)))


def basket_averages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_averages(_star(TableFolder(spark, folder)))


def basket_averages_literal(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_averages(_star(TableFolder(spark, folder)), Mode.LITERAL)


def stock_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_store_product(_star(TableFolder(spark, folder)))


def stock_by_store_product_literal(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_store_product(_star(TableFolder(spark, folder)), Mode.LITERAL)


# ------------------------------------------------------------------------ audits
def errors_products(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    return audits.product_errors(TableFolder(spark, folder)["product_stg"], batches)


def errors_stores(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    return audits.store_errors(TableFolder(spark, folder)["store_stg"], batches)


def errors_sales(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.sales_errors(t["sales_stg"], t["store_dim"], t["product_dim"], t["calendar_days"], batches)


def errors_inventory(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.inventory_errors(t["inventory_stg"], t["store_dim"], t["product_dim"], batches)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.error_summary(t["product_stg"], t["store_stg"], t["sales_stg"], t["inventory_stg"],
                                t["store_dim"], t["product_dim"], t["calendar_days"])


def quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.quality_gates(t["product_stg"], t["store_stg"], t["sales_stg"], t["product_dim"])


def rejected_facts(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.rejected_facts(audits.sales_outcomes(t["sales_stg"], t["store_dim"], t["product_dim"],
                                                       t["calendar_days"], t["sales_fact"], batches))


def sales_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.sales_batch_audit(t["sales_stg"], t["store_dim"], t["product_dim"], t["calendar_days"],
                                    t["sales_fact"])


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.orphan_facts(t["sales_stg"], t["inventory_stg"], t["store_dim"], t["product_dim"])


def resolve_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.resolve_sales_keys(t["sales_stg"], t["store_dim"], t["product_dim"], t["calendar_days"])


def business_key_problems(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.business_key_problems(t["product_dim"], t["product_stg"], t["store_dim"], t["store_stg"])


def check_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cal.check_calendar(TableFolder(spark, folder)["calendar_days"])


def check_published_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.check_published_constraints(
        {name: t[name] for name in ("product_dim", "store_dim", "sales_fact", "inventory_fact", "calendar_days")})


def validate_staged_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Report staging rows that break the staging schema, and hold them back: they are
    copied to a ``quarantine_<table>`` table, whose rows no publish takes."""
    wh = open_warehouse(spark, folder, root)
    staging = {name: wh.table(name) for name in STAGING_TABLES}
    found = audits.validate_staged_batches(staging).checkpoint(eager=True)
    for name, rows in staging.items():
        wh.append(f"quarantine_{name}", audits.held_back(rows, name, found))
    return found


def late_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_sales_lines(TableFolder(spark, folder)["sales_stg"])


def resent_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.resent_sales_keys(t["sales_stg"], t["sales_fact"])


def namesake_products(spark: SparkSession, folder: str) -> DataFrame:
    return audits.namesake_products(TableFolder(spark, folder)["product_dim"])


def receipts_across_stores(spark: SparkSession, folder: str) -> DataFrame:
    return audits.receipts_across_stores(TableFolder(spark, folder)["sales_fact"])


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.new_product_keys(t["product_stg"], t["product_dim"])


def rescale_money(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rescale_money(TableFolder(spark, folder)["product_dim"])


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.price_changes(t["product_stg"], t["product_dim"])


def turnover_restatement(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return audits.turnover_restatement(t["sales_fact"], t["product_dim"], t["product_stg"])


def price_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store every price that each product has held as table ``price_history`` of the warehouse.

    Run it before the staged product batches are purged; the table is written on return."""
    wh = open_warehouse(spark, folder, root)
    wh.replace_partitions("price_history", prices.price_history(wh.table("product_stg"), wh.table("product_dim")))
    return wh.table("price_history")


def turnover_at_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all staged products, stores and sales; turnover per store and month at the
    prices in force when each sale was loaded, and at the last ones."""
    wh = open_warehouse(spark, folder)
    wh.append("price_history", prices.price_history(wh.table("product_stg"), wh.table("product_dim")))
    opening = wh.largest_id("sales_fact")
    publish_all(wh, tables=("product_stg", "store_stg", "sales_stg"))
    return prices.turnover_at_sale_prices(
        wh.table("sales_fact"), opening, wh.table("price_history"),
        wh.table("store_dim"), wh.table("product_dim"), wh.table("calendar_days"))


def like_for_like_turnover(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return prices.like_for_like_turnover(t["sales_fact"], t["product_dim"], t["calendar_days"])


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    t = TableFolder(spark, folder)
    return prices.product_abc_classes(t["sales_fact"], t["product_dim"])


# ----------------------------------------------------------------------- publish
SALES_OUT = ["rowKey", "idCalender", "receipt", "idStore", "idProduct", "unitsSold", "rowBatchId"]
STOCK_OUT = ["rowKey", "idStore", "idProduct", "inStock", "rowBatchId"]


def _publish(wh: Warehouse, staging: str, batches: Sequence[int] | None, mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Publish batches of one staging table in the given order, by default the oldest."""
    return pub.publish(wh, batches if batches is not None else [_first_batch(wh.table(staging))], (staging,), mode).table


def publish_products(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Publish product batches in order; the dimension after the last one."""
    return _publish(open_warehouse(spark, folder), "product_stg", batches)


def publish_products_literal(spark: SparkSession, folder: str) -> DataFrame:
    products = _publish(open_warehouse(spark, folder), "product_stg", None, Mode.LITERAL)
    return products.select("id", "rowKey", "name", "category", *[F.col(c).cast("decimal(18,0)").alias(c) for c in ("cost", "price")], "rowBatchId")


def publish_stores(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Publish store batches in order; the dimension after the last one."""
    return _publish(open_warehouse(spark, folder), "store_stg", batches)


def publish_stores_literal(spark: SparkSession, folder: str) -> DataFrame:
    stores = _publish(open_warehouse(spark, folder), "store_stg", None, Mode.LITERAL)
    return stores.select("id", "rowKey", "name", "city", "location", "rowBatchId")


def publish_sales(spark: SparkSession, folder: str, batches: Sequence[int] | None = None,
                  mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Publish sales batches in order; the lines they inserted."""
    return _publish(open_warehouse(spark, folder), "sales_stg", batches, mode).select(*SALES_OUT)


def publish_sales_batches(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Publish the named sales batches (by default all that are staged) in order against the
    dimensions as they are; the lines inserted."""
    wh = open_warehouse(spark, folder)
    return _publish(wh, "sales_stg", staged_batch_ids(wh.table("sales_stg")) if batches is None else batches).select(*SALES_OUT)


def publish_sales_literal(spark: SparkSession, folder: str) -> DataFrame:
    return publish_sales(spark, folder, None, Mode.LITERAL)


def publish_inventory(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Publish stock batches in order; the records they inserted."""
    return _publish(open_warehouse(spark, folder), "inventory_stg", batches).select(*STOCK_OUT)


def publish_all(wh: Warehouse, mode: Mode | str = Mode.CORRECTED, tables: Sequence[str] = STAGING_TABLES) -> list[int]:
    """Publish every batch staged in ``tables`` in ascending order, dimensions before facts, and
    purge them from staging.  A failing batch raises, leaving the earlier batches published
    and purged and the later ones staged.  Returns the batches done."""
    batches = sorted(set().union(*(staged_batch_ids(wh.table(name)) for name in tables)))
    pub.publish(wh, batches, tables, mode, purge_after=True)
    return batches


def sales_by_business_keys(wh: Warehouse) -> DataFrame:
    """The sales fact with the business keys of the store and product its ids point to."""
    stores = wh.table("store_dim").select(F.col("id").alias("_sid"), F.col("rowKey").alias("store_rowKey"))
    products = wh.table("product_dim").select(F.col("id").alias("_pid"), F.col("rowKey").alias("product_rowKey"))
    facts = wh.table("sales_fact")
    return (facts.join(stores, facts["idStore"] == stores["_sid"], "left")
            .join(products, facts["idProduct"] == products["_pid"], "left")
            .select("rowKey", "idCalender", "receipt", "store_rowKey", "product_rowKey", "unitsSold", "rowBatchId"))


def publish_all_staged_batches(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    publish_all(wh)
    return sales_by_business_keys(wh)


def republish_late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every dimension batch, then every sales batch, in ascending order;
    the sales lines inserted."""
    wh = open_warehouse(spark, folder)
    for name in ("product_stg", "store_stg"):
        _publish(wh, name, staged_batch_ids(wh.table(name)))
    return _publish(wh, "sales_stg", staged_batch_ids(wh.table("sales_stg"))).select(*SALES_OUT)


def refresh_sales_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Summarise the published sales, publish all staged sales batches, and add theirs to the summary."""
    wh = open_warehouse(spark, folder, root)
    wh.own("sales_fact")
    summaries.refresh_summary(wh)
    batches = staged_batch_ids(wh.table("sales_stg"))
    pub.publish(wh, batches, ("sales_stg",), keyless=False)
    summaries.refresh_summary(wh, batches)
    return summaries.sales_summary(wh)


def withdraw_sales_batch(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Publish all staged sales batches, then take one (by default the oldest) back; the lines that are left of them."""
    wh = open_warehouse(spark, folder)
    batches = staged_batch_ids(wh.table("sales_stg"))
    pub.publish(wh, batches, ("sales_stg",), keyless=False)
    pub.withdraw_sales(wh, batch_id if batch_id is not None else batches[0])
    return wh.stored("sales_fact").where(F.col("loadBatchId") != 0).select(*SALES_OUT)


def extend_calendar(spark: SparkSession, folder: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2026, 12, 31),
                    root: str | None = None) -> DataFrame:
    """Add the days from ``first`` to ``last`` that the stored calendar lacks; the calendar."""
    wh = open_warehouse(spark, folder, root)
    days = wh.table("calendar_days")
    wh.append("calendar_days", cal.build_calendar(spark, first, last).join(days.select("datekey"), "datekey", "left_anti"))
    return wh.table("calendar_days")


def review_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all staged products, stores and sales, then the sales once more; for each logged error in a sales line
    whether it still stands, and whether the line's key has been published since."""
    wh = open_warehouse(spark, folder)
    loaded = ("product_stg", "store_stg", "sales_stg")
    pub.publish(wh, sorted(set().union(*(staged_batch_ids(wh.table(t)) for t in loaded))), loaded, keyless=False)
    pub.publish(wh, staged_batch_ids(wh.table("sales_stg")), ("sales_stg",), keyless=False)
    return audits.review_errors(*(wh.table(t) for t in ("errors", "sales_stg", "store_dim", "product_dim", "calendar_days", "sales_fact")))


def purge_batch(spark: SparkSession, folder: str, batch_id: int | None = None,
                staging: str = "sales_stg") -> DataFrame:
    """Purge one batch (by default the oldest) from a staging table; the rows that remain."""
    wh = open_warehouse(spark, folder)
    b = batch_id if batch_id is not None else _first_batch(wh.table(staging))
    pub.purge(wh, staging, b)
    return wh.table(staging)


def error_log_append(spark: SparkSession, folder: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Append the sales error rows of the given batches, in order, to a stored error
    log (by default the two oldest batches and then the oldest again); the log."""
    wh = open_warehouse(spark, folder)
    if batches is None:
        staged = staged_batch_ids(wh.table("sales_stg"))
        batches = staged[:2] + staged[:1]
    t = TableFolder(spark, folder)
    for b in batches:
        errors = audits.sales_errors(wh.table("sales_stg"), t["store_dim"], t["product_dim"], t["calendar_days"], [b])
        pub.append_errors(wh, errors, [b])
    return wh.table("errors")


def delivery_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered value that does not fit its staging column."""
    t = TableFolder(spark, folder)
    sales, products = (deliveries.type_errors(t[raw], staging).select(F.lit(raw).alias("table"), "*")
                       for raw, staging in (("sales_raw", "sales_stg"), ("product_raw", "product_stg")))
    return sales.unionAll(products)


def stage_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the delivered product and sales lines into staging; the sales lines staged."""
    wh, t, now = open_warehouse(spark, folder, root), TableFolder(spark, folder), pub.utc_now()
    deliveries.stage(wh, t["product_raw"], "product_stg", now)
    return deliveries.stage(wh, t["sales_raw"], "sales_stg", now)


def load_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take the delivered lines into the warehouse: extend the calendar, stage what fits, hold back what would make a load
    fail, and publish all that is staged; what became of each delivered sales line."""
    extend_calendar(spark, folder, root=(root := root or fresh_folder(spark, "warehouse")))
    stage_deliveries(spark, folder, root)
    wh = open_warehouse(spark, folder, root)
    deliveries.hold_back(wh)
    publish_all(wh)
    return deliveries.outcomes(wh, TableFolder(spark, folder)["sales_raw"])
