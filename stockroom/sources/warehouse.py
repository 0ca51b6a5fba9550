"""The warehouse's stored tables: Parquet tables in a database of their own, kept by Spark.

How a table is laid out decides what a load has to touch:

* staging tables are partitioned by load batch, so purging a batch drops its files;
* dimensions are partitioned by a hash of their key, so an upsert rewrites only the
  partitions of its keys, and each key keeps the batch that first brought it;
* facts are bucketed by key, so new keys are compared with history without moving it, and
  partitioned by the batch that loaded them (0 for rows from before the warehouse);
* the error log is partitioned by the batch that its entries are about.

Rows are brought together by partition before they are written, and a partition that is too
large for one task is written by several.

Tables start as those of a given folder, read in place.  The first change to a table copies
it into the warehouse.  Spark shows a write to readers only once all of its tasks are done.
One writer per table is assumed.  The database lives in the session's catalog: with a
metastore it outlives the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from .tables import read_table, table_path

#: Partitions of a dimension.
KEY_PARTS = 32


def key_part(key: Column | str) -> Column:
    """The partition of a dimension that holds ``key``."""
    return F.pmod(F.hash(key), F.lit(KEY_PARTS))


#: The column that each table is partitioned by.
PARTITIONED_BY = {
    "product_stg": "rowBatchId", "store_stg": "rowBatchId", "sales_stg": "rowBatchId", "inventory_stg": "rowBatchId",
    "product_dim": "keyPart", "store_dim": "keyPart", "sales_fact": "loadBatchId", "inventory_fact": "loadBatchId",
    "errors": "refRowBatchId", "sales_summary": "loadBatchId",
}
BUCKETED = ("sales_fact", "inventory_fact")


def _storage_columns(name: str) -> dict[str, Column]:
    """Columns that a table has only in storage, as they are for rows from a given folder."""
    if name in BUCKETED:
        return {"loadBatchId": F.lit(0)}
    if PARTITIONED_BY.get(name) == "keyPart":
        return {"firstBatchId": F.lit(None).cast("int"), "keyPart": key_part("rowKey")}
    return {}


class Warehouse:
    """The tables under ``root``; those not changed yet are read from ``seed_folder``."""

    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None, seeded: Sequence[str] = ()):
        self.spark, self.root = spark, root.rstrip("/")
        self.seed_folder, self.seeded = seed_folder, tuple(seeded)
        self.database = "stockroom_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    # ------------------------------------------------------------------- reading
    def has(self, name: str) -> bool:
        """Whether the warehouse has a copy of its own of table ``name``."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def stored(self, name: str) -> DataFrame:
        """Table ``name`` with the columns that only its storage uses."""
        if self.has(name):
            return self.spark.table(f"{self.database}.{name}")
        if name in self.seeded:
            rows = read_table(self.spark, self.seed_folder, name)
        elif name in TABLES:
            rows = self.spark.createDataFrame([], TABLES[name])
        else:
            raise KeyError(f"unknown table {name}")
        return rows.withColumns(_storage_columns(name))

    def table(self, name: str) -> DataFrame:
        """The current rows of table ``name``."""
        rows = self.stored(name)
        return rows.select(*TABLES[name].names) if name in TABLES else rows

    def largest_id(self, name: str) -> int:
        """The largest id of a table, 0 if it is empty, from the statistics in its files' footers."""
        path = f"{self.root}/{name}" if self.has(name) else table_path(self.seed_folder, name) if name in self.seeded else None
        if path is None:
            return 0
        # Only Spark's newer Parquet source answers aggregates from footers.
        footers = self.spark.newSession()
        footers.conf.set("spark.sql.sources.useV1SourceList", "")
        footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return footers.read.schema("id bigint").parquet(path).agg(F.max("id")).first()[0] or 0

    # ------------------------------------------------------------------- writing
    def own(self, name: str) -> None:
        """Copy a table that is still read from elsewhere into the warehouse."""
        if not self.has(name):
            self._create(name, self.stored(name))

    def _create(self, name: str, rows: DataFrame, part: str | None = None) -> None:
        part = part or PARTITIONED_BY.get(name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if name in BUCKETED:
            rows = rows.repartition(buckets, "rowKey")
        elif part:
            rows = rows.hint("rebalance", part)
        writer = rows.write.format("parquet")
        if part:
            writer = writer.partitionBy(part)
        if name in BUCKETED:
            writer = writer.bucketBy(buckets, "rowKey")
        writer.saveAsTable(f"{self.database}.{name}")
        self._written(name)

    def _insert(self, name: str, rows: DataFrame, part: str | None, overwrite: bool = False) -> None:
        if not self.has(name):
            if name not in TABLES:
                return self._create(name, rows, part)
            self.own(name)
        part = part or PARTITIONED_BY.get(name)
        if name in BUCKETED:
            rows = rows.repartition("rowKey")
        elif part:
            rows = rows.hint("rebalance", part)
        target = self.spark.table(f"{self.database}.{name}")
        rows.select(*[F.col(f.name).cast(f.dataType) for f in target.schema]).write.insertInto(
            f"{self.database}.{name}", overwrite=overwrite)
        self._written(name)

    def _written(self, name: str) -> None:
        """Let readers see what was written.  Spark takes a table of unknown size for a huge one
        and would move all lines to join them with it, so its files are measured."""
        # Streams write through a session of their own.
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        self.spark.sql(f"ANALYZE TABLE {self.database}.{name} COMPUTE STATISTICS NOSCAN")

    def append(self, name: str, rows: DataFrame, part: str | None = None) -> None:
        """Add ``rows`` to a table.  One that is new takes their columns and is partitioned by ``part``."""
        self._insert(name, rows, part)

    def replace_partitions(self, name: str, rows: DataFrame, part: str | None = None) -> None:
        """Write ``rows`` in place of those partitions of a table that they belong to."""
        conf, mode = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(mode)
        conf.set(mode, "dynamic")
        try:
            self._insert(name, rows, part, overwrite=True)
        finally:
            conf.set(mode, before)

    def drop_partitions(self, name: str, values: Iterable[int]) -> None:
        """Delete whole partitions of a table with their files; those that it lacks are passed over."""
        self.own(name)
        parts = ", ".join(f"PARTITION ({PARTITIONED_BY[name]} = {int(v)})" for v in values)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.database}.{name} DROP IF EXISTS {parts}")
