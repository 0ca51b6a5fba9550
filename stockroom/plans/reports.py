"""Star-join reports over the published warehouse.

Sales carry no price, so turnover and costs use each product's *current* price and
cost.  Lines are joined to their dimensions first and then aggregated once, by name and
period: nearly every line has a store, product and day of its own, so sums on those ids
would shuffle almost as many rows a second time.

Reports group by *names*, not ids, so stores or products sharing a name merge.
``Mode.LITERAL`` reproduces the legacy loader, whose reports join a fact's product id
to the product's business key instead of its id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import iso_year_week
from ..operators.lookup import join_by_business_key
from ..operators.spread import tasks_for
from ..schemas import Mode, ModeFlags, TOTAL_MONEY


@dataclass(frozen=True)
class Star:
    """The published tables a report reads."""

    sales: DataFrame
    stores: DataFrame
    products: DataFrame
    calendar: DataFrame
    inventory: DataFrame | None = None


def _store_attrs(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("id").alias("_store_id"), F.col("name").alias("store_name"), F.col("city"))


def _product_attrs(products: DataFrame, whole_money: bool) -> DataFrame:
    price, cost = F.col("price"), F.col("cost")
    if whole_money:
        price, cost = price.cast("decimal(18,0)"), cost.cast("decimal(18,0)")
    return products.select(F.col("id").alias("_product_id"), F.col("rowKey").alias("_product_key"),
                           F.col("name").alias("product_name"), "category",
                           price.alias("price"), cost.alias("cost"))


def _calendar_attrs(calendar: DataFrame) -> DataFrame:
    # The calendar holds one row per day: a size bound that makes broadcasting safe.
    return F.broadcast(calendar.select(F.col("datekey").alias("_datekey"), F.col("date").alias("day"),
                                       F.col("year").alias("cal_year"), F.col("monthNo").alias("cal_monthNo"),
                                       F.col("monthName").alias("cal_monthName"), F.col("week").alias("cal_week")))


def _join_products(facts: DataFrame, products: DataFrame, by_business_key: bool, whole_money: bool) -> DataFrame:
    attrs = _product_attrs(products, whole_money)
    if by_business_key:
        return join_by_business_key(facts, attrs.withColumnRenamed("_product_key", "rowKey"), "idProduct").drop("rowKey")
    return facts.join(attrs, F.col("idProduct") == F.col("_product_id"), "inner")


def daily_lines(star: Star, mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Each sales line's units, turnover and costs with its store, product and calendar attributes.

    Facts lacking a store, product or calendar match are left out.
    """
    flags = ModeFlags.of(mode)
    facts = star.sales.select("idStore", "idProduct", "idCalender", F.col("unitsSold").cast("bigint").alias("units"))
    joined = facts.join(_store_attrs(star.stores), F.col("idStore") == F.col("_store_id"), "inner")
    joined = _join_products(joined, star.products, flags.products_by_business_key, flags.whole_money)
    joined = joined.join(_calendar_attrs(star.calendar), F.col("idCalender") == F.col("_datekey"), "inner")
    return joined.withColumns({
        "turnover_part": (F.col("units") * F.col("price")),
        "costs_part": (F.col("units") * F.col("cost")),
    })


def _money_sum(c: str, whole_money: bool = False) -> Column:
    return F.sum(c).cast("decimal(38,0)" if whole_money else TOTAL_MONEY)


GRAINS = ("day", "week", "month", "year")


def _grain_columns(grain: str) -> tuple[list[Column], list[Column]]:
    """(group columns, columns carried along) for a period grain, derived from the sale date."""
    if grain == "day":
        # One calendar row per date, so these are fixed by the day; min() keeps a NULL
        # day (calendar rows without a date) deterministic.
        return [F.col("day")], [F.min("cal_year").alias("year"), F.min("cal_monthNo").alias("monthNo"),
                                F.min("cal_week").alias("week")]
    if grain == "week":
        return [iso_year_week("day").alias("yearWeek")], []
    if grain == "month":
        return [F.year("day").alias("year"), F.month("day").alias("monthNo")], []
    if grain == "year":
        return [F.year("day").alias("year")], []
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def _with_month_name(report: DataFrame) -> DataFrame:
    """Named after the aggregation, as text among the sums would force sorting."""
    return report.withColumn("monthName", F.date_format(F.make_date("year", "monthNo", F.lit(1)), "MMMM"))


def units_sold(star: Star, grain: str = "day", mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Units sold per store name, product name and period; sorted if the period is a day."""
    keys, carried = _grain_columns(grain)
    lines = daily_lines(star, mode)
    if grain == "day":
        # Names go through the aggregation as numbers, as text among the sums would force sorting.
        names = F.broadcast(_calendar_attrs(star.calendar).select(F.col("cal_monthName").alias("month")).distinct()
                            .withColumn("_month", F.row_number().over(Window.orderBy("month"))))
        lines = lines.join(names, F.col("cal_monthName") == F.col("month"), "left")
        carried = [*carried, F.min("_month").alias("_month")]
    agg = (lines.groupBy(F.col("store_name"), F.col("product_name"), *keys)
           .agg(*carried, F.sum("units").alias("total_units_sold")))
    if grain == "day":
        out = agg.join(names, "_month", "left").select(
            "store_name", "product_name", "year", "month", "week", "day", "total_units_sold")
        if Mode(mode) is Mode.LITERAL:
            return out.orderBy("store_name", "product_name", "year", "month", "week", "day")
        return out.orderBy("store_name", "product_name", "day")
    if grain == "week":
        return agg.select("store_name", "product_name", "yearWeek", "total_units_sold")
    if grain == "month":
        return _with_month_name(agg).select("store_name", "product_name", "year", "monthNo", "monthName", "total_units_sold")
    return agg.select("store_name", "product_name", "year", "total_units_sold")


def turnover_and_costs(star: Star, grain: str = "day", mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Turnover and costs at current prices per store name, product name and period; sorted by day."""
    flags = ModeFlags.of(mode)
    keys, carried = _grain_columns(grain)
    agg = (daily_lines(star, mode).groupBy(F.col("store_name"), F.col("product_name"), *keys)
           .agg(*carried, _money_sum("turnover_part", flags.whole_money).alias("turnover"),
                _money_sum("costs_part", flags.whole_money).alias("costs")))
    if grain == "day":
        return agg.select("store_name", "product_name", "year", "monthNo", "week", "day", "turnover", "costs") \
            .orderBy("store_name", "product_name", "year", "monthNo", "week", "day")
    if grain == "week":
        return agg.select("store_name", "product_name", "yearWeek", "turnover", "costs")
    if grain == "month":
        return _with_month_name(agg).select("store_name", "product_name", "year", "monthNo", "monthName", "turnover", "costs")
    return agg.select("store_name", "product_name", "year", "turnover", "costs")


def gross_margin_by_store_month(star: Star) -> DataFrame:
    """Turnover, costs, margin and margin share per store name and month of the sale date."""
    agg = (daily_lines(star).groupBy("store_name", F.year("day").alias("year"), F.month("day").alias("monthNo"))
           .agg(_money_sum("turnover_part").alias("turnover"), _money_sum("costs_part").alias("costs")))
    margin = (F.col("turnover") - F.col("costs")).cast(TOTAL_MONEY)
    return (agg.withColumn("margin", margin)
            .withColumn("margin_pct", F.when(F.col("turnover") != 0,
                                             F.col("margin").cast("double") / F.col("turnover").cast("double")))
            .select("store_name", "year", "monthNo", "turnover", "costs", "margin", "margin_pct"))


def top_products_by_turnover(star: Star, top: int = 10) -> DataFrame:
    """The ``top`` product names by turnover in each store name and month.

    Ranks have no gaps or ties (ties broken by product name, NULL last).  Spark
    plans ``row_number() <= k`` as a group limit that keeps only the top rows of
    each group before the shuffle.
    """
    monthly = turnover_and_costs(star, "month")
    w = Window.partitionBy("store_name", "year", "monthNo").orderBy(
        F.col("turnover").desc(), F.col("product_name").asc_nulls_last())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("store_name", "year", "monthNo", F.col("rank").cast("int"), "product_name", "turnover"))


PERIODS = {"all": [], "year": ["year"], "month": ["year", "monthNo"]}
PLACES = {"all": [], "city": ["city"], "store": ["city", "idStore"]}
GOODS = {"all": [], "category": ["category"]}


def sales_cube(star: Star) -> DataFrame:
    """Units, turnover and costs for every combination of period, place and goods, subtotals included.

    The columns period, place and goods name the level of a row.  They tell subtotals from
    groups whose year, month, city or category is NULL in the tables.  Lines are summed once
    by the finest levels, so the subtotals are made from those few sums and not from the lines.
    """
    finest = ["year", "monthNo", "city", "idStore", "category"]
    sums = daily_lines(star).withColumnsRenamed({"cal_year": "year", "cal_monthNo": "monthNo"}).groupBy(*finest).agg(
        F.sum("units").alias("units"), _money_sum("turnover_part").alias("turnover_part"), _money_sum("costs_part").alias("costs_part"))
    levels = [[*period, *place, *goods] for period in PERIODS.values() for place in PLACES.values() for goods in GOODS.values()]

    def level(*names: tuple[str, str]) -> Column:
        """The first of ``names`` (level, column) whose column is grouped by."""
        return F.coalesce(*(F.when(F.grouping(column) == 0, name) for name, column in names), F.lit("all"))

    return sums.groupingSets(levels, *finest).agg(
        level(("month", "monthNo"), ("year", "year")).alias("period"),
        level(("store", "idStore"), ("city", "city")).alias("place"), level(("category", "category")).alias("goods"),
        F.sum("units").alias("total_units"), _money_sum("turnover_part").alias("turnover"), _money_sum("costs_part").alias("costs"),
    ).select("period", "place", "goods", *finest, "total_units", "turnover", "costs")


def sales_star(star: Star) -> DataFrame:
    """Each sales fact with its store, product and calendar attributes; unmatched facts are left out."""
    facts = star.sales.select("id", "rowKey", "receipt", "unitsSold", "idStore", "idProduct", "idCalender")
    joined = facts.join(_store_attrs(star.stores), F.col("idStore") == F.col("_store_id"), "inner")
    joined = joined.join(_product_attrs(star.products, False), F.col("idProduct") == F.col("_product_id"), "inner")
    joined = joined.join(_calendar_attrs(star.calendar), F.col("idCalender") == F.col("_datekey"), "inner")
    return joined.select(
        "id", "rowKey", "receipt", "unitsSold", "store_name", "city", "product_name", "category", "price", "cost",
        F.col("day").alias("date"), F.col("cal_year").alias("year"), F.col("cal_monthNo").alias("monthNo"),
        F.col("cal_week").alias("week"),
        (F.col("unitsSold") * F.col("price")).cast(TOTAL_MONEY).alias("line_turnover"),
        (F.col("unitsSold") * F.col("cost")).cast(TOTAL_MONEY).alias("line_costs"))


# ---------------------------------------------------------------------- baskets
def basket_totals(star: Star, mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Per receipt text: turnover at current prices, items bought and distinct products.

    Lines are partitioned by receipt once, which serves the sums per product and those
    per receipt.  The number of partitions follows the number of lines.
    """
    flags = ModeFlags.of(mode)
    per_product = star.sales.select("receipt", "idProduct", "unitsSold").repartition(tasks_for(star.sales), "receipt").groupBy("receipt", "idProduct").agg(F.sum("unitsSold").alias("units"))
    priced = _join_products(per_product, star.products, flags.products_by_business_key, flags.whole_money)
    return (priced.groupBy("receipt")
            .agg(_money_sum_expr(F.col("units") * F.col("price"), flags.whole_money).alias("basket_turnover"),
                 F.sum("units").cast("bigint").alias("total_items"),
                 F.count_distinct("idProduct").alias("unique_products_in_basket")))


def _money_sum_expr(c: Column, whole_money: bool) -> Column:
    return F.sum(c).cast("decimal(38,0)" if whole_money else TOTAL_MONEY)


def _idiv(a: str, b: str) -> Column:
    """SQL ``a div b`` on two named columns: exact quotient truncated toward zero."""
    return F.expr(f"`{a}` div `{b}`")


def basket_averages(star: Star, mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Mean basket turnover, mean price per item (a mean of per-basket ratios) and mean items.

    Corrected: doubles; baskets with no items are left out of the price mean.
    Literal: means truncated to 6 places, the item mean truncated to an integer,
    and a basket with zero items fails the job.
    """
    baskets = basket_totals(star, mode)
    if Mode(mode) is Mode.CORRECTED:
        ratio = F.when(F.col("total_items") != 0,
                       F.col("basket_turnover").cast("double") / F.col("total_items").cast("double"))
        return baskets.agg(F.avg(F.col("basket_turnover").cast("double")).alias("avg_turnover"),
                           F.avg(ratio).alias("avg_price_per_item"),
                           F.avg(F.col("total_items").cast("double")).alias("avg_items_per_basket"))
    micro = 1_000_000
    per_basket = baskets.withColumns({
        "_t_micro": (F.col("basket_turnover") * F.lit(micro)).cast("decimal(38,0)"),
        "_items": F.when(F.col("total_items") == 0,
                         F.raise_error(F.lit("a basket with zero items divides by zero")))
                   .otherwise(F.col("total_items")),
    }).withColumn("_ratio_micro", _idiv("_t_micro", "_items"))
    sums = per_basket.agg(
        F.count(F.lit(1)).alias("_n"), F.sum("basket_turnover").cast("decimal(38,0)").alias("_t"),
        F.sum(F.col("_ratio_micro").cast("decimal(38,0)")).alias("_r"), F.sum("total_items").alias("_i"))
    sums = sums.withColumns({"_n": F.when(F.col("_n") > 0, F.col("_n")),
                             "_t": (F.col("_t") * F.lit(micro)).cast("decimal(38,0)")})
    return sums.select(
        (_idiv("_t", "_n").cast("decimal(38,0)") / F.lit(micro)).cast("decimal(38,6)").alias("avg_turnover"),
        (_idiv("_r", "_n").cast("decimal(38,0)") / F.lit(micro)).cast("decimal(38,6)").alias("avg_price_per_item"),
        _idiv("_i", "_n").cast("bigint").alias("avg_items_per_basket"))


# ------------------------------------------------------------------------ stock
def stock_by_store_product(star: Star, mode: Mode | str = Mode.CORRECTED) -> DataFrame:
    """Stock on hand per store name and product name: the sum of all stock records."""
    flags = ModeFlags.of(mode)
    assert star.inventory is not None, "the stock report needs the inventory fact"
    pairs = star.inventory.groupBy("idStore", "idProduct").agg(F.sum("inStock").alias("stock"))
    joined = pairs.join(_store_attrs(star.stores), F.col("idStore") == F.col("_store_id"), "inner")
    joined = _join_products(joined, star.products, flags.products_by_business_key, False)
    return (joined.groupBy("store_name", "product_name").agg(F.sum("stock").cast("bigint").alias("total_stock"))
            .orderBy("store_name", "product_name"))
