"""Publishing staged batches into the warehouse.

A publish takes any number of load batches and leaves the warehouse as if they had been
published one after another: products, stores, sales and stock of the first, then of the
second, and so on.  It does so in one pass, so the number of Spark jobs does not depend on
the number of batches:

* each row knows the place of its batch in the order of loading;
* a dimension takes the last row of each key, and remembers the place at which a key came;
* a fact resolves only to keys that were there at its place;
* of the lines with one key, the first that may be inserted is.

A batch that breaks a constraint stops the run: those before it are published, it and those
after it are not.  Everything is checked and numbered before the first write, and each write
can be repeated: the error log takes each entry once, upserts give the same rows, and known
facts are skipped.  So a stopped publish can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utf16_length
from ..operators.constraints import ConstraintViolation
from ..operators.keys import assign_surrogate_keys
from ..operators.lookup import lookup_date_key, lookup_key_in_time
from ..operators.merge import insert_new, latest_by_key, second_missing_keys, upsert_type1
from ..operators.quality import (Rule, any_broken, inventory_rules, product_rules, repair_amounts, repair_text,
                                 sales_rules, store_rules, violations)
from ..operators.staging import batches_in_order, staged_batch_ids
from ..schemas import ERRORS, REF_TABLE, STAGING_TABLES, WIDTHS, Mode, ModeFlags
from ..sources.warehouse import Warehouse, key_part

ERROR_KEY = ("refTable", "refColumn", "refId", "refRowBatchId")

#: The published table of each staging table, and the columns that a row brings to it.
DIMENSIONS = {"product_stg": "product_dim", "store_stg": "store_dim"}
ATTRIBUTES = {"product_stg": ("name", "category", "cost", "price"), "store_stg": ("name", "city", "location")}
FACTS = {"sales_stg": "sales_fact", "inventory_stg": "inventory_fact"}
MEASURES = {"sales_stg": ("receipt", "unitsSold"), "inventory_stg": ("inStock",)}


@dataclass
class PublishResult:
    """What a publish wrote: the last table it worked on (a dimension as it is now, or the
    inserted facts) and the error rows it logged."""

    table: DataFrame
    errors: DataFrame


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# -------------------------------------------------------------------- error log
def append_errors(wh: Warehouse, errors: DataFrame, batches: Sequence[int], dedupe: bool = True) -> DataFrame:
    """Append error rows of some load batches to the log with new ids above every existing id; the rows added.

    Rows already logged are never rewritten; with ``dedupe`` an entry already logged for the
    same staged row, column and batch is not logged again.  Only the log of the batches at
    hand is read.
    """
    wh.own("errors")
    log = wh.table("errors").where(F.col("refRowBatchId").isin(batches))
    if dedupe:
        errors = errors.dropDuplicates(list(ERROR_KEY)).join(log.select(*ERROR_KEY), list(ERROR_KEY), "left_anti")
    last = wh.largest_id("errors")
    wh.append("errors", assign_surrogate_keys(errors, start=last))
    return wh.table("errors").where(F.col("refRowBatchId").isin(batches) & (F.col("id") > last))


def _rules(staging: str, flags: ModeFlags) -> list[Rule]:
    """The rules whose violations a publish logs."""
    if staging == "sales_stg":
        return sales_rules(full=flags.log_unresolved)
    if staging == "inventory_stg":
        return inventory_rules() if flags.log_unresolved else []
    rules = product_rules if staging == "product_stg" else store_rules
    return rules(flags.check_text_width) if flags.rules_before_repair else []


# ------------------------------------------------------------------- dimensions
def _over_width(staging: str) -> Column:
    return any_broken([Rule(c, utf16_length(c) > w, "") for c, w in WIDTHS[staging].items() if c != "rowKey"])


def dimension_source(staging: str, rows: DataFrame, flags: ModeFlags) -> DataFrame:
    """Staged dimension rows, repaired, without those that do not fit."""
    fitting = rows.where(~_over_width(staging)) if flags.check_text_width else rows
    if staging == "product_stg":
        source = repair_text(repair_amounts(fitting), ("name", "category"))
        return source.withColumns({c: F.col(c).cast("decimal(18,0)") for c in ("cost", "price")}) if flags.whole_money else source
    source = repair_text(fitting, ATTRIBUTES[staging])
    return source.withColumns({c: F.col("location") for c in ("name", "city")}) if flags.stores_from_location else source


# ------------------------------------------------------------------------ facts
def insertable(staging: str, flags: ModeFlags) -> Column:
    """Whether a resolved line may be inserted if its key is new."""
    ok = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    if staging == "sales_stg":
        ok = ok & F.col("datekey").isNotNull()
    if flags.reject_and_log_nulls:
        ok = ok & ~any_broken(sales_rules() if staging == "sales_stg" else inventory_rules())
    return ok


def resolved_lines(wh: Warehouse, staging: str, lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines with the ids of their store and product and, for sales, their datekey."""
    lines = lookup_key_in_time(lines, stores, "idStore", "store_id", "store")
    lines = lookup_key_in_time(lines, products, "idProduct", "product_id", "product")
    return lookup_date_key(lines, wh.table("calendar_days"), fail=False) if staging == "sales_stg" else lines


# ---------------------------------------------------------------------- publish
def publish(wh: Warehouse, batches: Sequence[int], tables: Sequence[str] = STAGING_TABLES, mode: Mode | str = Mode.CORRECTED,
            now: dt.datetime | None = None, staged: DataFrame | None = None, purge_after: bool = False,
            keyless: bool = True) -> PublishResult:
    """Publish load batches from staging ``tables`` as if one after another, in the order given.

    ``staged`` supplies the landed rows of a single table directly, as a stream does.  With
    ``purge_after``, published batches leave staging.  Without ``keyless``, rows that have no
    rowKey are judged and their errors logged, but they are not published.
    """
    flags, now = ModeFlags.of(mode), now or utc_now()
    batches = list(dict.fromkeys(map(int, batches)))
    for table in [*map((DIMENSIONS | FACTS).get, tables), *(tables if purge_after else ())]:
        wh.own(table)
    rows = {t: batches_in_order(staged if staged is not None else publishable(wh, t), batches) for t in tables}
    to_publish = (lambda r: r) if keyless else (lambda r: r.where(F.col("rowKey").isNotNull()))
    problems = [_repeated_keys(t, to_publish(rows[t])) for t in tables if t in DIMENSIONS]

    # Dimensions: the last row of each key, and ids for new keys.  Keys brought by a batch of
    # this run, in this run or in one that was stopped, are there from that batch on.
    place = lambda batch: F.coalesce(F.array_position(F.array(*map(F.lit, batches)).cast("array<int>"), batch).cast("int"), F.lit(0))
    keys, latest, inserted = {}, {}, {}
    for staging, table in DIMENSIONS.items():
        held = wh.stored(table)
        if staging not in tables:
            keys[table] = held.select("rowKey", "id", F.lit(0).alias("since"))
            continue
        source = dimension_source(staging, to_publish(rows[staging]), flags)
        latest[staging] = latest_by_key(source, ATTRIBUTES[staging])
        new = latest[staging].join(held.select(F.col("rowKey").alias("_held")), F.col("rowKey").eqNullSafe(F.col("_held")), "left_anti")
        inserted[staging] = assign_surrogate_keys(new, ["since", "rowKey"], wh.largest_id(table)).withColumn("keyPart", key_part("rowKey"))
        keys[table] = held.select("rowKey", "id", place(F.col("firstBatchId")).alias("since")).unionByName(
            inserted[staging].select("rowKey", "id", "since"))
        problems.append(_missing_keys(held.where(F.col("rowKey").isNull()).select("firstBatchId"), source))

    # Facts: lines resolved at their place, and the first new line of each key.
    resolved, new_facts = {}, {}
    for staging in (t for t in tables if t in FACTS):
        lines = resolved[staging] = resolved_lines(wh, staging, rows[staging], keys["store_dim"], keys["product_dim"]).persist()
        problems.append(_repeated_keys(staging, to_publish(lines)))
        unclear = [c for c in lines.columns if c.endswith("_problem")]
        problems.append(lines.select("_at", F.coalesce(*unclear).alias("problem")).where(F.col("problem").isNotNull()))
        history, candidates = wh.stored(FACTS[staging]), to_publish(lines).where(insertable(staging, flags))
        new = new_facts[staging] = insert_new(history, candidates)
        problems.append(_missing_keys(history.where(F.col("rowKey").isNull()).select("rowBatchId"), candidates))
        if not flags.reject_and_log_nulls:
            missing = reduce(Column.__or__, (F.col(c).isNull() for c in MEASURES[staging]))
            problems.append(new.where(missing).select("_at", F.lit(f"a new line has NULL {' or '.join(MEASURES[staging])}").alias("problem")))

    errors = reduce(DataFrame.unionByName, (violations((rows | resolved)[t], _rules(t, flags), REF_TABLE[t])
                                            for t in tables if _rules(t, flags)), wh.table("errors").drop("id").limit(0))
    try:
        failed = reduce(DataFrame.unionByName, problems).orderBy("_at", "problem").first()
        if failed is not None:
            batch = batches[failed["_at"] - 1]
            publish(wh, batches[:failed["_at"] - 1], tables, mode, now, staged, purge_after, keyless)
            if not flags.reject_and_log_nulls:  # the legacy loader logs a batch before it merges it
                append_errors(wh, errors.where(F.col("refRowBatchId") == batch), [batch], flags.dedupe_error_log)
            raise ConstraintViolation(f"batch {batch}: {failed['problem']}")
        facts = {t: _numbered_facts(wh, t, new, now) for t, new in new_facts.items()}
        logged = append_errors(wh, errors, batches, flags.dedupe_error_log)
        for staging in latest:
            _upsert(wh, staging, latest[staging], inserted[staging], now)
        for staging, (numbered, _) in facts.items():
            wh.append(FACTS[staging], numbered)
    finally:
        for lines in resolved.values():
            lines.unpersist()
    if purge_after:
        for staging in tables:
            purge(wh, staging, *batches)
    last = tables[-1]
    if last in DIMENSIONS:
        return PublishResult(wh.table(DIMENSIONS[last]), logged)
    return PublishResult(wh.stored(FACTS[last]).where(F.col("loadBatchId").isin(batches) & (F.col("id") > facts[last][1])).drop("loadBatchId"), logged)


def _repeated_keys(staging: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy("_at", "rowKey").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "_at", F.concat(F.lit(f"{staging} holds rowKey "), F.coalesce("rowKey", F.lit("NULL")), F.lit(" on "), "_n", F.lit(" rows")).alias("problem"))


def _missing_keys(held: DataFrame, source: DataFrame) -> DataFrame:
    owner = F.coalesce(F.concat(F.lit(" by batch "), F.col("owner").cast("string")), F.lit(""))
    return second_missing_keys(held, source).select("_at", F.concat(F.lit("a NULL rowKey is already published"), owner).alias("problem"))


def _numbered_facts(wh: Warehouse, staging: str, new: DataFrame, now: dt.datetime) -> tuple[DataFrame, int]:
    """New facts as they are stored, and the largest id before them."""
    last = wh.largest_id(FACTS[staging])
    date = [F.col("datekey").alias("idCalender")] if staging == "sales_stg" else []
    rows = new.select("rowKey", *date, F.col("store_id").alias("idStore"), F.col("product_id").alias("idProduct"), *MEASURES[staging],
                      "rowBatchId", F.col("rowBatchId").alias("loadBatchId"), F.lit(now).cast("timestamp").alias("rowCreated"))
    return assign_surrogate_keys(rows, start=last), last


def _upsert(wh: Warehouse, staging: str, latest: DataFrame, inserted: DataFrame, now: dt.datetime) -> None:
    """Rewrite those partitions of a dimension that hold keys of ``latest``."""
    table = DIMENSIONS[staging]
    touched = [r[0] for r in latest.select(key_part("rowKey")).distinct().collect()]
    held = wh.stored(table).where(F.col("keyPart").isin(touched))
    wh.replace_partitions(table, upsert_type1(held, latest, inserted, ATTRIBUTES[staging], now))


def publish_products(wh: Warehouse, batch_id: int, mode: Mode | str = Mode.CORRECTED, now: dt.datetime | None = None) -> PublishResult:
    """Check, repair, log and upsert one staged product batch."""
    return publish(wh, [batch_id], ("product_stg",), mode, now)


def publish_stores(wh: Warehouse, batch_id: int, mode: Mode | str = Mode.CORRECTED, now: dt.datetime | None = None) -> PublishResult:
    """Check, repair, log and upsert one staged store batch."""
    return publish(wh, [batch_id], ("store_stg",), mode, now)


def publish_sales(wh: Warehouse, batch_id: int, mode: Mode | str = Mode.CORRECTED, now: dt.datetime | None = None) -> PublishResult:
    """Resolve, log and insert the new lines of one staged sales batch."""
    return publish(wh, [batch_id], ("sales_stg",), mode, now)


def publish_inventory(wh: Warehouse, batch_id: int, mode: Mode | str = Mode.CORRECTED, now: dt.datetime | None = None) -> PublishResult:
    """Resolve, log and insert the new records of one staged stock batch."""
    return publish(wh, [batch_id], ("inventory_stg",), mode, now)


# ---------------------------------------------------------------------- staging
def publishable(wh: Warehouse, staging: str) -> DataFrame:
    """The rows of a staging table that are neither held back nor of a withdrawn batch."""
    rows, held = wh.table(staging), f"quarantine_{staging}"
    if wh.has(held):
        rows = rows.join(wh.table(held).select("id"), "id", "left_anti")
    if staging == "sales_stg" and wh.has("sales_withdrawn"):
        rows = rows.where(~F.col("rowBatchId").isin(staged_batch_ids(wh.table("sales_withdrawn"))))
    return rows


def purge(wh: Warehouse, staging: str, *batches: int) -> None:
    """Delete load batches from a staging table, published or not."""
    wh.drop_partitions(staging, batches)


def withdraw_sales(wh: Warehouse, batch_id: int) -> None:
    """Take a published sales batch back, as if it had never been published.

    Its facts and logged errors go.  Lines of later batches that repeat its keys, ignored until
    now, are published in its place, as far as they are still staged.  Its facts are kept in ``sales_withdrawn``, which keeps the
    batch from being published again.  A batch that has not been published is left as it is, and a
    stopped withdrawal can be run again.
    """
    facts = wh.stored("sales_fact").where(F.col("loadBatchId") == batch_id)
    errors = wh.table("errors").where(F.col("refRowBatchId") == batch_id)
    of_sales = F.col("refTable") == REF_TABLE["sales_stg"]
    if not (wh.has("sales_withdrawn") and batch_id in staged_batch_ids(wh.table("sales_withdrawn"))):
        if facts.isEmpty() and errors.where(of_sales).isEmpty():
            return
        # A batch that brought errors alone is marked by a row without a key.
        marked = facts.select("rowKey", "rowBatchId") if not facts.isEmpty() else errors.limit(1).select(
            F.lit(None).cast("string").alias("rowKey"), F.col("refRowBatchId").alias("rowBatchId"))
        wh.append("sales_withdrawn", marked, part="rowBatchId")
    wh.drop_partitions("sales_fact", [batch_id])
    if errors.where(~of_sales).isEmpty():
        wh.drop_partitions("errors", [batch_id])
    else:
        wh.replace_partitions("errors", errors.where(~of_sales))
    keys = wh.table("sales_withdrawn").where(F.col("rowBatchId") == batch_id).select("rowKey").distinct()
    repeated = publishable(wh, "sales_stg").where(F.col("rowBatchId") > batch_id).join(keys, "rowKey", "left_semi")
    publish(wh, staged_batch_ids(repeated), ("sales_stg",), staged=repeated)
