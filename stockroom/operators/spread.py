"""Numbers of tasks that follow the size of a table, so that what one task holds does not.

Adaptive execution merges shuffle partitions until they reach a size in compressed bytes.
Keys and units compress well, and hash tables over such a partition take up to fifty times
that size.  A number of tasks set by rows keeps each of them small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task should get.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks to spread ``table`` over.  Its rows are counted, which takes a stored table's footers alone."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))
