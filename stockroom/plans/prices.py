"""Prices over time, and turnover by product and by month.

Sales lines carry no price and the product dimension keeps only the current one, so each
published price change restates all turnover before it.  The price history keeps what the
dimension forgets.  It is built from the dimension and the staged product batches, and so
has to be written before those batches are purged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.constraints import ConstraintViolation
from ..operators.spread import tasks_for
from ..operators.staging import conflicting_keys, distinct_staged
from ..schemas import TOTAL_MONEY
from .audits import merged_product_rows

#: Turnover shares, in percent, below which a product is in class A and in class B.
CLASS_A, CLASS_B = 80, 95


def price_history(product_stg: DataFrame, product_dim: DataFrame) -> DataFrame:
    """(rowKey, version, price, from_batch, to_batch): each unbroken stretch of one price.

    Staged batches follow the dimension's price in ascending order.  Repeating the current
    price starts no new stretch, and the price held last has no ``to_batch``.
    """
    clash = conflicting_keys(distinct_staged(product_stg).where(F.col("rowKey").isNotNull())).first()
    if clash:
        raise ConstraintViolation(f"product_stg: batch {clash['rowBatchId']} holds rowKey {clash['rowKey']!r} on {clash['n_ids']} rows")
    columns = ["rowKey", F.col("rowBatchId").alias("from_batch"), "price"]
    held = product_dim.where(F.col("rowKey").isNotNull()).select(F.lit(False).alias("_staged"), *columns).unionByName(
        merged_product_rows(product_stg).select(F.lit(True).alias("_staged"), *columns))
    in_order = Window.partitionBy("rowKey").orderBy("_staged", "from_batch")
    changes = held.withColumns({"_before": F.lag("price").over(in_order), "_first": F.row_number().over(in_order) == 1}).where(
        F.col("_first") | ~F.col("price").eqNullSafe(F.col("_before")))
    return changes.select("rowKey", F.row_number().over(in_order).alias("version"), "price", "from_batch",
                          F.lead("from_batch").over(in_order).alias("to_batch"))


def turnover_at_sale_prices(sales: DataFrame, opening_id: int, history: DataFrame, stores: DataFrame,
                            products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Turnover per store and month at the price of the batch that loaded each line, and at the last price.

    Lines with an id up to ``opening_id`` were there before the history begins and have each
    product's first price.  A product without a key has no history and keeps its price.

    Units are added up per store, product, month and batch before they meet prices, so that a
    product on many lines brings few rows, and in tasks whose size does not grow with the sales.
    """
    last = Window.partitionBy("rowKey").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = history.withColumn("_now", F.last("price").over(last)).groupBy("rowKey").agg(
        F.collect_list(F.struct("version", F.col("price").alias("_then"), "_now", "from_batch", "to_batch")).alias("_versions"))
    priced = products.select(F.col("id").alias("idProduct"), "rowKey", "price").join(versions, "rowKey", "left").drop("rowKey")
    months = F.broadcast(calendar.where(F.col("date").isNotNull()).select(
        F.col("datekey").alias("idCalender"), F.year("date").alias("year"), F.month("date").alias("monthNo")))
    opening = F.coalesce(F.col("id") <= opening_id, F.lit(False))
    tasks, group = tasks_for(sales), ["idStore", "idProduct", "year", "monthNo"]
    units = sales.join(months, "idCalender").select(
        *group, "unitsSold", opening.alias("_opening"), F.when(~opening, F.col("rowBatchId")).alias("_batch")).repartition(
        tasks, *group).groupBy(*group, "_opening", "_batch").agg(F.sum("unitsSold").alias("_units"))
    in_force = lambda v: F.when(F.col("_opening"), v["version"] == 1).otherwise(
        (v["from_batch"] <= F.col("_batch")) & (v["to_batch"].isNull() | (F.col("_batch") < v["to_batch"])))
    valued = units.repartition(tasks, "idProduct").join(priced, "idProduct").select(
        "idStore", "year", "monthNo", "_units", "price", F.explode_outer(F.filter("_versions", in_force)).alias("_held"))
    total = lambda amount: F.sum(amount).cast(TOTAL_MONEY)
    by_store = valued.groupBy("idStore", "year", "monthNo").agg(
        *[total(F.col("_units") * F.coalesce(f"_held.{price}", "price")).alias(price) for price in ("_then", "_now")])
    return by_store.join(stores.select(F.col("id").alias("idStore"), F.col("rowKey").alias("store_rowKey")), "idStore").groupBy(
        "store_rowKey", "year", "monthNo").agg(total("_then").alias("turnover"), total("_now").alias("restated_turnover"))


def like_for_like_turnover(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store's monthly turnover beside that of the same month a year earlier, where it has both."""
    months = F.broadcast(calendar.where(F.col("date").isNotNull()).select(
        "datekey", F.year("date").alias("year"), F.month("date").alias("monthNo")))
    monthly = sales.select("idStore", "idProduct", "idCalender", "unitsSold").join(
        products.select("id", "price"), F.col("idProduct") == F.col("id")).join(
        months, F.col("idCalender") == F.col("datekey")).groupBy("idStore", "year", "monthNo").agg(
        F.sum(F.col("unitsSold") * F.col("price")).cast(TOTAL_MONEY).alias("turnover"))
    year_before = Window.partitionBy("idStore", "monthNo").orderBy("year").rangeBetween(-1, -1)
    previous = F.col("previous_turnover")
    return monthly.withColumn("previous_turnover", F.first("turnover").over(year_before)).where(previous.isNotNull()).select(
        "idStore", "year", "monthNo", "turnover", "previous_turnover",
        (F.col("turnover") - previous).cast(TOTAL_MONEY).alias("change"),
        F.when(previous > 0, F.col("turnover").cast("double") / previous.cast("double")).alias("ratio"))


def product_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's turnover, its share with all that sell better, and its class A, B or C.

    Running sums need the products in order.  They are range-partitioned, summed within
    partitions and shifted by the sums of the partitions before, so no task gets them all.
    """
    units = sales.groupBy("idProduct").agg(F.sum("unitsSold").alias("_units"))
    turnover = products.select("id", "price").join(units, F.col("id") == F.col("idProduct"), "left").select(
        F.col("id").alias("idProduct"), F.coalesce(F.col("_units") * F.col("price"), F.lit(0)).cast(TOTAL_MONEY).alias("turnover"))
    # The checkpoint fixes which partition each product is in.
    placed = turnover.repartitionByRange(F.desc("turnover"), "idProduct").withColumn("_part", F.spark_partition_id()).checkpoint()
    gain = F.when(F.col("turnover") > 0, F.col("turnover")).otherwise(0).cast(TOTAL_MONEY)
    # One row for each partition.
    parts = placed.groupBy("_part").agg(F.sum(gain).cast(TOTAL_MONEY).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shifts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(TOTAL_MONEY).alias("_shift"),
                          F.sum("_sum").over(every).cast(TOTAL_MONEY).alias("_total"))
    within = Window.partitionBy("_part").orderBy(F.desc("turnover"), "idProduct").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_within", F.sum(gain).over(within).cast(TOTAL_MONEY)).join(F.broadcast(shifts), "_part").withColumn(
        "_up_to", (F.col("_shift") + F.col("_within")).cast(TOTAL_MONEY))
    before, total, sells = 100 * (F.col("_up_to") - F.col("turnover")), F.col("_total"), F.col("turnover") > 0
    return summed.select(
        "idProduct", "turnover",
        F.when(sells, F.col("_up_to").cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(sells & (before < CLASS_A * total), "A").when(sells & (before < CLASS_B * total), "B").otherwise("C").alias("class"))
