"""Tables written to the shared working folder, to cut lineage between steps.

A written table survives lost executors, has a known size and no inherited
partitioning, so later joins are planned from the data as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, computed once and read back from the shared folder."""
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
