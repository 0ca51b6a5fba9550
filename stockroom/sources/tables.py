"""Reading the warehouse's tables from a folder of Parquet files.

Each table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a directory of
parts).  Tables are read with their declared schema, so a scan only reads the
columns a plan uses and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder, with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


class TableFolder:
    """A read-only set of tables in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
