"""Loading deliveries, all text, into the typed staging tables.

A delivered line is refused if a value does not fit its staging column or if its batch
already has its business key.  Refused lines go to ``<table>_refused`` with the reason;
the others are staged with new ids, so a second run stages nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import business_number, utf16_length
from ..operators.keys import assign_surrogate_keys
from ..operators.staging import distinct_staged
from ..schemas import REF_TABLE, STAGING_TABLES, TABLES, WIDTHS, Mode, ModeFlags
from ..sources.warehouse import Warehouse
from .publish import DIMENSIONS, dimension_source

RANGES = {"int": (-(2**31), 2**31 - 1), "smallint": (-(2**15), 2**15 - 1)}
BOOKKEEPING = ("id", "rowBatchId", "rowCreated")


def value_fits(staging: str, column: str) -> Column:
    """Whether a delivered text fits a staging column; NULL always does.

    Spaces around numbers and dates don't count.  Amounts must fit to the cent.
    """
    value, kind = F.trim(column), TABLES[staging][column].dataType.simpleString()
    if kind == "string":
        fits = utf16_length(column) <= WIDTHS[staging][column]
    elif kind == "date":
        fits = value.rlike(r"^\d{4}-\d\d-\d\d\z") & ~value.startswith("0000") & value.try_cast("date").isNotNull()
    elif kind in RANGES:
        fits = value.rlike(r"^[+-]?[0-9]+\z") & F.coalesce(value.try_cast("bigint").between(*RANGES[kind]), F.lit(False))
    else:
        fits = value.rlike(r"^[+-]?0*[0-9]{0,16}(\.[0-9]{0,2}0*)?\z") & value.rlike("[0-9]")
    return F.col(column).isNull() | fits


def _columns(staging: str) -> list[str]:
    return [c for c in TABLES[staging].fieldNames() if c not in BOOKKEEPING]


def type_errors(lines: DataFrame, staging: str) -> DataFrame:
    """(line_id, column, value, rowBatchId) of every value that does not fit its column."""
    found = F.array(*(F.when(~value_fits(staging, c), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in _columns(staging)))
    return lines.select("line_id", F.explode(F.array_compact(found)).alias("e"), "rowBatchId").select(
        "line_id", "e.column", "e.value", "rowBatchId")


def stage(wh: Warehouse, lines: DataFrame, staging: str, now: dt.datetime) -> DataFrame:
    """Stage delivered ``lines``; those staged, typed, with their line_id.

    Lines that an earlier run staged or refused are passed over."""
    key, columns = ["rowBatchId", "rowKey"], _columns(staging)
    for done in (f"{staging}_taken", f"{staging}_refused"):
        if wh.has(done):
            lines = lines.join(wh.table(done).select("line_id"), "line_id", "left_anti")
    held = wh.table(staging)
    same = lambda a, b: reduce(Column.__and__, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in key))
    fits = reduce(Column.__and__, (value_fits(staging, c) for c in columns))
    fitting = lines.where(fits)
    new = fitting.alias("l").join(held.select(*key).alias("h"), same("l", "h"), "left_anti")
    # The first line of each key; sums before the shuffle keep lines without a key from piling up.
    first = new.groupBy(*key).agg(F.min("line_id").alias("line_id")).select("line_id")
    typed = new.join(first, "line_id", "left_semi").select("line_id", "rowBatchId", *(
        (F.col(c) if TABLES[staging][c].dataType.simpleString() == "string" else F.trim(c).cast(TABLES[staging][c].dataType)).alias(c)
        for c in columns))
    staged = assign_surrogate_keys(typed, ["line_id"], wh.largest_id(staging)).withColumn("rowCreated", F.lit(now).cast("timestamp"))
    refused = lines.join(staged.select("line_id"), "line_id", "left_anti").withColumn(
        "reason", F.when(~fits, "a value does not fit its column").otherwise("the batch already has this key"))
    refused, taken = refused.checkpoint(), staged.select("line_id", "id", *columns, "rowBatchId").checkpoint()
    wh.append(staging, staged)
    wh.append(f"{staging}_refused", refused)
    wh.append(f"{staging}_taken", taken.select("line_id", "id"))
    return taken.drop("id")


def unpublishable(wh: Warehouse, staging: str) -> DataFrame:
    """Staged rows on which a load would fail, with the reason.

    These are rows without a key and, for dimensions, new keys that read as the same number as a
    key from before their batch: sales could then not tell which of them is meant.
    """
    staged = distinct_staged(wh.table(staging))
    keyless = staged.where(F.col("rowKey").isNull()).withColumn("reason", F.lit("the row has no key"))
    if staging not in DIMENSIONS:
        return keyless
    number = business_number("rowKey").alias("number")
    held = wh.table(DIMENSIONS[staging]).select("rowKey", number, F.lit(None).cast("int").alias("batch"))
    merged = dimension_source(staging, staged, ModeFlags.of(Mode.CORRECTED)).select("rowKey", number, F.col("rowBatchId").alias("batch"))
    keys = held.unionByName(merged).where("number IS NOT NULL").groupBy("number", "rowKey").agg(F.min(F.struct("batch")).alias("came"))
    # A null batch, that of keys already published, comes before all others.
    first = keys.groupBy("number").agg(F.min("came").alias("first"))
    later = keys.join(first, "number").where(F.col("came") > F.col("first")).select("rowKey")
    return keyless.unionByName(staged.join(later, "rowKey", "left_semi").select(*staged.columns).withColumn(
        "reason", F.lit("another key already reads as this number")))


def hold_back(wh: Warehouse) -> None:
    """Keep staged rows on which a load would fail from being published."""
    for staging in STAGING_TABLES:
        rows, held = unpublishable(wh, staging), f"quarantine_{staging}"
        wh.append(held, rows.join(wh.table(held).select("id"), "id", "left_anti") if wh.has(held) else rows)


def outcomes(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """What became of each delivered sales line: 'refused', 'rejected', 'known key' or 'inserted'."""
    staged = wh.table("sales_stg_taken").join(wh.table("quarantine_sales_stg").select("id"), "id", "left_anti")
    rejected = wh.table("errors").where(F.col("refTable") == REF_TABLE["sales_stg"]).select(F.col("refId").alias("id")).distinct()
    inserted = wh.stored("sales_fact").where(F.col("loadBatchId") != 0).select("rowKey", F.col("loadBatchId").alias("rowBatchId"), F.lit(True).alias("_inserted"))
    judged = staged.join(rejected.withColumn("_rejected", F.lit(True)), "id", "left").select("line_id", "_rejected", F.lit(True).alias("_staged"))
    return lines.select("line_id", "rowKey", "rowBatchId").join(judged, "line_id", "left").join(inserted, ["rowKey", "rowBatchId"], "left").select(
        "line_id", "rowKey", "rowBatchId", F.when(F.col("_staged").isNull(), "refused").when(F.col("_rejected"), "rejected")
        .when(F.col("_inserted"), "inserted").otherwise("known key").alias("outcome"))
