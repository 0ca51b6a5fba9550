"""Declared schemas, text widths and the two publishing modes of the warehouse.

Every table is a flat ``StructType``; nothing is inferred.  Generated ids and the
fact columns that point at them are ``bigint``.  Money is ``decimal(18,2)``; in
literal mode the published product money columns hold whole units.
"""

from __future__ import annotations

import enum
from dataclasses import dataclass

from pyspark.sql import types as T


class Mode(str, enum.Enum):
    """How closely publishing and reports follow the legacy loader.

    ``CORRECTED`` (the default) evaluates rules before repairs, keeps each store
    column, joins facts to products by id, logs every rejected fact and keeps
    cents.  ``LITERAL`` reproduces what the legacy loader does, defects
    included.
    """

    CORRECTED = "corrected"
    LITERAL = "literal"


@dataclass(frozen=True)
class ModeFlags:
    """The behaviour switches derived from a :class:`Mode`, each read in one place."""

    rules_before_repair: bool
    stores_from_location: bool
    products_by_business_key: bool
    whole_money: bool
    reject_and_log_nulls: bool
    log_unresolved: bool
    truncate_item_mean: bool
    dedupe_error_log: bool
    check_text_width: bool

    @staticmethod
    def of(mode: Mode | str) -> "ModeFlags":
        literal = Mode(mode) is Mode.LITERAL
        return ModeFlags(
            rules_before_repair=not literal,
            stores_from_location=literal,
            products_by_business_key=literal,
            whole_money=literal,
            reject_and_log_nulls=not literal,
            log_unresolved=not literal,
            truncate_item_mean=literal,
            dedupe_error_log=not literal,
            check_text_width=not literal,
        )


MONEY = T.DecimalType(18, 2)
WHOLE_MONEY = T.DecimalType(18, 0)
TOTAL_MONEY = T.DecimalType(38, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


PRODUCT_STG = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("name", T.StringType()),
    _f("category", T.StringType()), _f("cost", MONEY), _f("price", MONEY),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

STORE_STG = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("name", T.StringType()),
    _f("city", T.StringType()), _f("location", T.StringType()),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

SALES_STG = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("idCalender", T.DateType()),
    _f("receipt", T.StringType()), _f("idStore", T.IntegerType()), _f("idProduct", T.IntegerType()),
    _f("unitsSold", T.ShortType()), _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

INVENTORY_STG = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("idStore", T.IntegerType()),
    _f("idProduct", T.IntegerType()), _f("inStock", T.IntegerType()),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

PRODUCT_DIM = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("name", T.StringType()),
    _f("category", T.StringType()), _f("cost", MONEY), _f("price", MONEY),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
    _f("rowModified", T.TimestampType()),
])

STORE_DIM = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("name", T.StringType()),
    _f("city", T.StringType()), _f("location", T.StringType()),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
    _f("rowModified", T.TimestampType()),
])

SALES_FACT = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("idCalender", T.IntegerType()),
    _f("receipt", T.StringType()), _f("idStore", T.LongType()), _f("idProduct", T.LongType()),
    _f("unitsSold", T.ShortType()), _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

INVENTORY_FACT = T.StructType([
    _f("id", T.LongType()), _f("rowKey", T.StringType()), _f("idStore", T.LongType()),
    _f("idProduct", T.LongType()), _f("inStock", T.IntegerType()),
    _f("rowBatchId", T.IntegerType()), _f("rowCreated", T.TimestampType()),
])

CALENDAR = T.StructType([
    _f("datekey", T.IntegerType()), _f("date", T.DateType()), _f("year", T.IntegerType()),
    _f("monthNo", T.IntegerType()), _f("monthName", T.StringType()), _f("YYYY_MM", T.StringType()),
    _f("week", T.IntegerType()), _f("yearWeek", T.StringType()),
])

ERRORS = T.StructType([
    _f("id", T.LongType()), _f("refTable", T.StringType()), _f("refColumn", T.StringType()),
    _f("refId", T.LongType()), _f("refRowBatchId", T.IntegerType()), _f("error", T.StringType()),
])

# Warehouse table name -> declared schema.  Staging tables come first, in load order.
TABLES: dict[str, T.StructType] = {
    "product_stg": PRODUCT_STG,
    "store_stg": STORE_STG,
    "sales_stg": SALES_STG,
    "inventory_stg": INVENTORY_STG,
    "product_dim": PRODUCT_DIM,
    "store_dim": STORE_DIM,
    "calendar_days": CALENDAR,
    "sales_fact": SALES_FACT,
    "inventory_fact": INVENTORY_FACT,
    "errors": ERRORS,
}

STAGING_TABLES = ("product_stg", "store_stg", "sales_stg", "inventory_stg")

# Names the error log uses for the staging tables and dimensions (the loader's own table names).
REF_TABLE = {
    "product_stg": "dimProduct_stg",
    "store_stg": "dimStores_stg",
    "sales_stg": "factSales_stg",
    "inventory_stg": "factInventory_stg",
}
DIMENSION_LABEL = {"product_dim": "dimProduct", "store_dim": "dimStores", "calendar_days": "dimCalender"}

# Text widths in UTF-16 code units, from the declared nvarchar/varchar columns.
WIDTHS: dict[str, dict[str, int]] = {
    "product_stg": {"rowKey": 200, "name": 200, "category": 50},
    "store_stg": {"rowKey": 200, "name": 50, "city": 50, "location": 50},
    "sales_stg": {"rowKey": 200, "receipt": 20},
    "inventory_stg": {"rowKey": 200},
    "product_dim": {"rowKey": 200, "name": 200, "category": 50},
    "store_dim": {"rowKey": 200, "name": 50, "city": 50, "location": 50},
    "sales_fact": {"rowKey": 200, "receipt": 20},
    "inventory_fact": {"rowKey": 200},
    "calendar_days": {"monthName": 20, "YYYY_MM": 7, "yearWeek": 7},
    "errors": {"refTable": 20, "refColumn": 20, "error": 100},
}

# Declared NOT NULL columns of the published tables.
REQUIRED: dict[str, tuple[str, ...]] = {
    "product_dim": ("id", "cost", "price", "rowBatchId", "rowCreated", "rowModified"),
    "store_dim": ("id", "name", "city", "location", "rowBatchId", "rowCreated", "rowModified"),
    "sales_fact": ("id", "idCalender", "receipt", "idStore", "idProduct", "unitsSold", "rowBatchId", "rowCreated"),
    "inventory_fact": ("id", "idStore", "idProduct", "inStock", "rowBatchId", "rowCreated"),
    "calendar_days": ("datekey",),
}

# Unique keys of the published tables (NULLs compare equal).
UNIQUE: dict[str, tuple[str, ...]] = {
    "product_dim": ("id", "rowKey"),
    "store_dim": ("id", "rowKey"),
    "sales_fact": ("id", "rowKey"),
    "inventory_fact": ("id", "rowKey"),
    "calendar_days": ("datekey", "date"),
}
