"""Checks and audits over staged and published tables.

The quality rules depend only on a staged row and the dimensions it is judged
against, so the per-batch error lists of every batch come out of one pass over a
staging table: the batch is just a column, and a single batch is a filter that
reaches the Parquet scan.  No audit loops over batches in the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import batch_first_day, business_number, utf16_length
from ..operators.constraints import repeated_in_large
from ..operators.keys import assign_surrogate_keys, max_id
from ..operators.lookup import orphan_facts as anti_join_orphans
from ..operators.lookup import resolve_inventory, resolve_sales
from ..operators.quality import (any_broken, inventory_rules, product_gate, product_rules, repair_amounts,
                                 repair_text, sales_gate, sales_rules, store_gate, store_rules, violations)
from ..operators.lookup import lookup_surrogate_key
from ..operators.spread import tasks_for
from ..operators.staging import distinct_staged
from ..schemas import REF_TABLE, REQUIRED, UNIQUE, WIDTHS


def _only(df: DataFrame, batches: Sequence[int] | None, col: str = "rowBatchId") -> DataFrame:
    return df if batches is None else df.where(F.col(col).isin([int(b) for b in batches]))


# ---------------------------------------------------------------- error lists
def product_errors(product_stg: DataFrame, batches: Sequence[int] | None = None) -> DataFrame:
    """Error rows of staged products, judged on the values as landed."""
    staged = distinct_staged(_only(product_stg, batches))
    return violations(staged, product_rules(), REF_TABLE["product_stg"])


def store_errors(store_stg: DataFrame, batches: Sequence[int] | None = None) -> DataFrame:
    staged = distinct_staged(_only(store_stg, batches))
    return violations(staged, store_rules(), REF_TABLE["store_stg"])


def resolved_sales(sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
                   batches: Sequence[int] | None = None) -> DataFrame:
    """Distinct staged sales lines with their store, product and date keys (NULL when unresolved)."""
    return resolve_sales(distinct_staged(_only(sales_stg, batches)), stores, products, calendar)


def sales_errors(sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
                 batches: Sequence[int] | None = None) -> DataFrame:
    resolved = resolved_sales(sales_stg, stores, products, calendar, batches)
    return violations(resolved, sales_rules(), REF_TABLE["sales_stg"])


def review_errors(log: DataFrame, sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
                  facts: DataFrame) -> DataFrame:
    """The logged errors in sales lines with their ``status``, 'open' where the staged line still breaks that rule and
    else 'settled', and whether the line's key is ``in_fact``.

    Most lines and facts have no logged error.  They are passed by in hash joins, which sort neither."""
    entry = ["refId", "refColumn", "error"]
    logged = log.where(F.col("refTable") == REF_TABLE["sales_stg"]).select(*entry, "refRowBatchId")
    lines = distinct_staged(sales_stg.join(logged.select(F.col("refId").alias("id")).hint("shuffle_hash"), "id", "left_semi")).checkpoint()
    still = sales_errors(lines, stores, products, calendar).select(*entry, F.lit("open").alias("status"))
    keyed = logged.join(lines.select(F.col("id").alias("refId"), "rowKey").distinct(), "refId", "left")
    keys = facts.select("rowKey").join(lines.select("rowKey").hint("shuffle_hash"), "rowKey", "left_semi").distinct().withColumn("in_fact", F.lit(True))
    return keyed.join(still, entry, "left").join(keys, "rowKey", "left").select(
        "refColumn", "refId", "refRowBatchId", "error", F.coalesce("status", F.lit("settled")).alias("status"),
        F.coalesce("in_fact", F.lit(False)).alias("in_fact"))


def inventory_errors(inventory_stg: DataFrame, stores: DataFrame, products: DataFrame,
                     batches: Sequence[int] | None = None) -> DataFrame:
    resolved = resolve_inventory(distinct_staged(_only(inventory_stg, batches)), stores, products)
    return violations(resolved, inventory_rules(), REF_TABLE["inventory_stg"])


def error_summary(product_stg: DataFrame, store_stg: DataFrame, sales_stg: DataFrame, inventory_stg: DataFrame,
                  stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Error counts per staging table, column, message and batch, beside the batch's staged row count."""
    errors = (product_errors(product_stg).unionByName(store_errors(store_stg))
              .unionByName(sales_errors(sales_stg, stores, products, calendar))
              .unionByName(inventory_errors(inventory_stg, stores, products)))
    counts = errors.groupBy("refTable", "refColumn", "error", "refRowBatchId").agg(F.count(F.lit(1)).alias("n_errors"))
    staged = None
    for name, df in (("product_stg", product_stg), ("store_stg", store_stg), ("sales_stg", sales_stg),
                     ("inventory_stg", inventory_stg)):
        part = (df.groupBy(F.col("rowBatchId").alias("refRowBatchId"))
                .agg(F.count_distinct("id").alias("n_staged_rows"))
                .withColumn("refTable", F.lit(REF_TABLE[name])))
        staged = part if staged is None else staged.unionByName(part)
    return (counts.join(F.broadcast(staged), ["refTable", "refRowBatchId"], "left")
            .select("refTable", "refColumn", "error", "refRowBatchId", "n_errors", "n_staged_rows"))


# ------------------------------------------------------------------ outcomes
def sales_outcomes(sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
                   sales_fact: DataFrame, batches: Sequence[int] | None = None) -> DataFrame:
    """Each distinct staged sales line with its outcome when its batch is published alone:
    'rejected' (breaks a rule), 'known key' (already published) or 'inserted'."""
    resolved = resolved_sales(sales_stg, stores, products, calendar, batches)
    known = sales_fact.select("rowKey").join(resolved.select("rowKey").distinct(), "rowKey", "left_semi") \
        .distinct().withColumn("_known", F.lit(True))
    judged = resolved.join(known, "rowKey", "left")
    outcome = (F.when(any_broken(sales_rules()), F.lit("rejected"))
               .when(F.col("_known"), F.lit("known key")).otherwise(F.lit("inserted")))
    return judged.withColumn("outcome", outcome).drop("_known")


def rejected_facts(outcomes: DataFrame) -> DataFrame:
    """Staged lines a publish would not insert, with the reason."""
    return (outcomes.where(F.col("outcome") != "inserted")
            .select("id", "rowKey", F.col("outcome").alias("reason")))


def sales_batch_audit(sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame,
                      sales_fact: DataFrame) -> DataFrame:
    """Per staged batch: landed, distinct and repeated rows, outcomes and error rows."""
    landed = sales_stg.groupBy("rowBatchId").agg(F.count(F.lit(1)).alias("landed_rows"))
    outcomes = (sales_outcomes(sales_stg, stores, products, calendar, sales_fact)
                .withColumn("n_errors", F.size(F.filter(F.array(*[F.when(r.predicate, F.lit(1)) for r in sales_rules()]),
                                                        lambda x: x.isNotNull()))))
    per_batch = outcomes.groupBy("rowBatchId").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "known key").alias("known_keys"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.sum("n_errors").cast("bigint").alias("error_rows"))
    return (landed.join(per_batch, "rowBatchId", "left")
            .select("rowBatchId", "landed_rows", "distinct_rows",
                    (F.col("landed_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "inserted", "known_keys", "rejected", "error_rows"))


def quality_gates(product_stg: DataFrame, store_stg: DataFrame, sales_stg: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Per entity and staged batch, whether any row fails the loader's quality gate."""
    sales = lookup_surrogate_key(distinct_staged(sales_stg), products, "idProduct", "product_id", "product")
    parts = []
    for entity, df, gate in (("product", distinct_staged(product_stg), product_gate()),
                             ("store", distinct_staged(store_stg), store_gate()),
                             ("sales", sales, sales_gate())):
        parts.append(df.groupBy("rowBatchId").agg(F.count_if(gate).alias("violating_rows"))
                     .select(F.lit(entity).alias("entity"), "rowBatchId",
                             (F.col("violating_rows") > 0).alias("has_violations"), "violating_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_facts(sales_stg: DataFrame, inventory_stg: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Staged business numbers with no dimension row, per staging table and column."""
    parts = []
    for table, df in (("sales_stg", sales_stg), ("inventory_stg", inventory_stg)):
        staged = distinct_staged(df)
        for column, dim in (("idStore", stores), ("idProduct", products)):
            parts.append(anti_join_orphans(staged, dim, column).groupBy(F.col(column).alias("value"))
                         .agg(F.count_distinct("id").alias("n_rows"), F.min("rowBatchId").alias("first_batch"),
                              F.max("rowBatchId").alias("last_batch"))
                         .select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                                 F.col("value").cast("int"), "n_rows", "first_batch", "last_batch"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_sales_keys(sales_stg: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct staged sales line's warehouse keys, NULL where unresolved."""
    return resolved_sales(sales_stg, stores, products, calendar).select("id", "rowBatchId", "store_id",
                                                                        "product_id", "datekey")


# ------------------------------------------------------------- business keys
def business_key_problems(product_dim: DataFrame, product_stg: DataFrame, store_dim: DataFrame,
                          store_stg: DataFrame) -> DataFrame:
    """Dimension keys a staged number can never match, or would match ambiguously."""
    parts = []
    for entity, dim, stg in (("product", product_dim, product_stg), ("store", store_dim, store_stg)):
        keys = dim.select("rowKey").unionByName(stg.select("rowKey")).distinct() \
            .withColumn("number", business_number("rowKey"))
        shared = (keys.where(F.col("number").isNotNull()).groupBy("number")
                  .agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1).select("number"))
        with_shared = keys.join(shared.withColumn("_shared", F.lit(True)), "number", "left")
        problems = F.filter(F.array(
            F.when(F.col("rowKey").isNull(), F.lit("null key")),
            F.when(F.col("rowKey").isNotNull() & F.col("number").isNull(), F.lit("not numeric")),
            F.when(F.col("_shared"), F.lit("shared number"))), lambda p: p.isNotNull())
        parts.append(with_shared.select(F.lit(entity).alias("entity"), "rowKey", "number",
                                        F.explode(problems).alias("problem")))
    return parts[0].unionByName(parts[1])


def new_product_keys(product_stg: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Surrogate ids for staged product keys new to the dimension, after its largest id, in key order."""
    new = (product_stg.select("rowKey").where(F.col("rowKey").isNotNull()).distinct()
           .join(product_dim.select("rowKey"), "rowKey", "left_anti"))
    return assign_surrogate_keys(new, ["rowKey"], max_id(product_dim)).select("rowKey", "id")


# ----------------------------------------------------------------- published
def check_published_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken unique key and NOT NULL column of the published tables."""
    parts: list[DataFrame] = []
    for table, df in tables.items():
        tasks = tasks_for(df)
        for column in UNIQUE.get(table, ()):
            parts.append(repeated_in_large(df, [column], tasks).select(
                F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit("duplicate").alias("rule"),
                F.col(column).cast("string").alias("value"), F.col("n_rows")))
        required = [c for c in REQUIRED.get(table, ()) if c in df.columns]
        if required:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
            stacked = counts.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).alias("n_rows")) for c in required])).alias("s"))
            parts.append(stacked.where(F.col("s.n_rows") > 0).select(
                F.lit(table).alias("table"), F.col("s.column").alias("column"), F.lit("null").alias("rule"),
                F.lit(None).cast("string").alias("value"), F.col("s.n_rows").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_staged_batches(staging: dict[str, DataFrame]) -> DataFrame:
    """Landed staging rows that break the staging schema: 'too long', 'duplicate key',
    'repeated row' or 'missing value', one row per (table, id, column, rule)."""
    parts: list[DataFrame] = []
    for table, landed in staging.items():
        # Copies share their id, so one partitioning serves all that looks for them.
        tasks = tasks_for(landed)
        df = landed.repartition(tasks, "id")
        staged = distinct_staged(df)
        widths = WIDTHS[table]
        too_long = F.filter(F.array(*[F.when(utf16_length(c) > w, F.lit(c)) for c, w in widths.items()]),
                            lambda x: x.isNotNull())
        parts.append(staged.select("id", "rowBatchId", F.explode(too_long).alias("column"))
                     .withColumn("rule", F.lit("too long")).withColumn("table", F.lit(table)))
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("id", "rowBatchId", "rowCreated")]),
                           lambda x: x.isNotNull())
        parts.append(landed.select("id", "rowBatchId", F.explode(missing).alias("column")).distinct()
                     .withColumn("rule", F.lit("missing value")).withColumn("table", F.lit(table)))
        shared = repeated_in_large(staged, ["rowBatchId", "rowKey"], tasks)
        parts.append(staged.join(shared, staged["rowBatchId"].eqNullSafe(shared["rowBatchId"])
                                 & staged["rowKey"].eqNullSafe(shared["rowKey"]), "left_semi")
                     .select("id", "rowBatchId", F.lit("rowKey").alias("column"))
                     .withColumn("rule", F.lit("duplicate key")).withColumn("table", F.lit(table)))
        parts.append(df.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"), F.min("rowBatchId").alias("rowBatchId"))
                     .where(F.col("_copies") > 1)
                     .select("id", "rowBatchId", F.lit(None).cast("string").alias("column"))
                     .withColumn("rule", F.lit("repeated row")).withColumn("table", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "id", "rowBatchId", "column", "rule")


def held_back(staging: DataFrame, table: str, found: DataFrame) -> DataFrame:
    """The rows of a staging table with a violation among ``found``.

    Repeated copies alone do not hold a row back; publishing reads each id once."""
    held = found.where((F.col("table") == table) & (F.col("rule") != "repeated row")).select("id").distinct()
    return staging.join(held, "id", "left_semi").withColumn("reason", F.lit("the row breaks the staging schema"))


# ------------------------------------------------------------------- history
def late_sales_lines(sales_stg: DataFrame) -> DataFrame:
    """Staged lines dated before the week their batch covers, counted by weeks late
    (1 to 7 days before the batch's first day is one week late)."""
    staged = distinct_staged(sales_stg).where(F.col("idCalender").isNotNull())
    days_early = F.datediff(batch_first_day("rowBatchId"), F.col("idCalender"))
    return (staged.where(days_early > 0)
            .groupBy("rowBatchId", (F.floor((days_early - 1) / 7) + 1).cast("int").alias("weeks_late"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def resent_sales_keys(sales_stg: DataFrame, sales_fact: DataFrame) -> DataFrame:
    """Staged lines whose exact key was published already or staged in an earlier batch."""
    staged = distinct_staged(sales_stg).select("id", "rowKey", "rowBatchId", "unitsSold")
    published = (sales_fact.select("rowKey", F.col("rowBatchId").alias("_pub_batch"),
                                   F.col("unitsSold").alias("_pub_units"))
                 .join(staged.select("rowKey").distinct(), "rowKey", "left_semi"))
    first = (staged.where(F.col("rowKey").isNotNull()).groupBy("rowKey")
             .agg(F.min_by(F.struct("rowBatchId", "unitsSold"), F.struct("rowBatchId", "id")).alias("_first")))
    joined = staged.join(published, "rowKey", "left").join(first, "rowKey", "left")
    earlier_staged = F.col("_first.rowBatchId") < F.col("rowBatchId")
    seen = (F.when(F.col("_pub_batch").isNotNull(), F.lit("published"))
            .when(earlier_staged, F.lit("staged")))
    first_batch = F.when(F.col("_pub_batch").isNotNull(), F.col("_pub_batch")).otherwise(F.col("_first.rowBatchId"))
    earlier_units = F.when(F.col("_pub_batch").isNotNull(), F.col("_pub_units")).otherwise(F.col("_first.unitsSold"))
    return (joined.withColumn("first_seen", seen).where(F.col("first_seen").isNotNull())
            .select("id", "rowKey", "rowBatchId", "first_seen", first_batch.cast("int").alias("first_batch"),
                    (~F.col("unitsSold").eqNullSafe(earlier_units)).alias("units_differ")))


def namesake_products(product_dim: DataFrame) -> DataFrame:
    """Names held by two or more products, with their price range."""
    return (product_dim.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_products"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .where(F.col("n_products") >= 2))


def receipts_across_stores(sales_fact: DataFrame) -> DataFrame:
    """Receipt numbers used by more than one store."""
    return (sales_fact.groupBy("receipt")
            .agg(F.count_distinct("idStore").alias("n_stores"), F.count(F.lit(1)).alias("n_lines"),
                 F.min("idCalender").alias("first_datekey"), F.max("idCalender").alias("last_datekey"))
            .where(F.col("n_stores") >= 2))


# --------------------------------------------------------------- price history
def merged_product_rows(product_stg: DataFrame) -> DataFrame:
    """Staged product rows as a publish merges them: one per id, repaired, over-long text left out."""
    staged = distinct_staged(product_stg)
    fits = (F.coalesce(utf16_length("name") <= WIDTHS["product_stg"]["name"], F.lit(True))
            & F.coalesce(utf16_length("category") <= WIDTHS["product_stg"]["category"], F.lit(True)))
    return repair_text(repair_amounts(staged.where(fits)), ("name", "category")).where(F.col("rowKey").isNotNull())


def price_changes(product_stg: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per staged batch, in order, products whose cost or price would change against the
    dimension as it stands after the earlier batches.

    The state of a key before batch b is its latest merged row from an earlier
    batch, else its published row, so the sequence is a window over each key's
    rows rather than a loop over batches.
    """
    merged = merged_product_rows(product_stg).select("rowKey", "rowBatchId", "cost", "price")
    published = product_dim.select("rowKey", F.col("cost").alias("_dim_cost"), F.col("price").alias("_dim_price"))
    w = Window.partitionBy("rowKey").orderBy("rowBatchId")
    with_prev = (merged.withColumns({"_prev_cost": F.lag("cost").over(w), "_prev_price": F.lag("price").over(w),
                                     "_prev_batch": F.lag("rowBatchId").over(w)})
                 .join(published, "rowKey", "left"))
    has_prev = F.col("_prev_batch").isNotNull()
    old_cost = F.when(has_prev, F.col("_prev_cost")).otherwise(F.col("_dim_cost"))
    old_price = F.when(has_prev, F.col("_prev_price")).otherwise(F.col("_dim_price"))
    existed = has_prev | F.col("_dim_price").isNotNull() | F.col("_dim_cost").isNotNull()
    out = with_prev.select("rowKey", "rowBatchId", old_cost.alias("old_cost"), F.col("cost").alias("new_cost"),
                           old_price.alias("old_price"), F.col("price").alias("new_price"), existed.alias("_existed"))
    return (out.where(F.col("_existed") & (~F.col("old_cost").eqNullSafe(F.col("new_cost"))
                                            | ~F.col("old_price").eqNullSafe(F.col("new_price"))))
            .drop("_existed"))


def latest_prices(product_stg: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Each published product's price after every staged batch is published in order."""
    last = (merged_product_rows(product_stg).groupBy("rowKey")
            .agg(F.max_by("price", "rowBatchId").alias("_new_price")))
    return (product_dim.select("id", "rowKey", F.col("price").alias("old_price"))
            .join(last, "rowKey", "left")
            .withColumn("new_price", F.coalesce(F.col("_new_price"), F.col("old_price"))).drop("_new_price"))


def turnover_restatement(sales_fact: DataFrame, product_dim: DataFrame, product_stg: DataFrame) -> DataFrame:
    """Per product, historical turnover at today's prices and after all staged price changes."""
    units = sales_fact.groupBy("idProduct").agg(F.sum("unitsSold").alias("_units"))
    prices = latest_prices(product_stg, product_dim)
    joined = units.join(prices, F.col("idProduct") == F.col("id"), "inner")
    money = "decimal(38,2)"
    old = (F.col("_units") * F.col("old_price")).cast(money)
    new = (F.col("_units") * F.col("new_price")).cast(money)
    return (joined.select("idProduct", "rowKey", old.alias("old_turnover"), new.alias("new_turnover"))
            .withColumn("difference", (F.col("new_turnover") - F.col("old_turnover")).cast(money))
            .where(F.col("difference") != 0))


def rescale_money(product_dim: DataFrame) -> DataFrame:
    """Product cost and price in whole units, halves away from zero, as the legacy loader stores them."""
    return product_dim.select("id", "rowKey", F.col("cost").cast("decimal(18,0)").alias("cost"),
                              F.col("price").cast("decimal(18,0)").alias("price"))

