"""Staged sales as a stream: publishing batches as they land, and live aggregates.

Staged files land in a staging folder; Structured Streaming's file source picks
up new files, and its checkpoint (in the shared working folder) records which
files each micro-batch consumed, so a restart resumes where the last committed
micro-batch ended.

* :func:`publish_stream` hands each micro-batch to ``foreachBatch``, which publishes the
  load batches it holds in ascending order.  A load batch may land in several files,
  days apart: each publish inserts and logs only what is new, so later files add their
  lines and a replayed micro-batch is harmless.
* :func:`count_stream` keeps running counts.  Load batches may land in any order and
  lines may come twice, so it stores the lines of each load batch once, and the counts of
  each load batch beside them.  A micro-batch reads and rewrites only the load batches that
  it brings lines of.  The stream itself holds no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import batch_first_day
from ..jobs import SALES_OUT, open_warehouse
from ..operators.lookup import resolve_sales
from ..operators.quality import sales_rules, violations
from ..operators.staging import distinct_staged, staged_batch_ids
from ..plans import publish as pub
from ..schemas import REF_TABLE, SALES_STG
from ..session import fresh_folder
from ..sources.tables import TableFolder, table_path
from ..sources.warehouse import Warehouse

# Lines dated more than this many days before their batch's first day are too late to count.
LATENESS_DAYS = 56

def staged_stream(spark: SparkSession, path: str, schema: T.StructType = SALES_STG,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A staging table as a stream of landed files.  ``path`` is a folder of landed
    Parquet files or a single Parquet file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())


def publish_stream(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Publish what the stream delivers of each load batch, in ascending order."""
    def publish_micro_batch(df: DataFrame, epoch_id: int) -> None:
        landed = df.persist()
        batches = staged_batch_ids(landed)
        inserted = pub.publish(wh, batches, ("sales_stg",), staged=landed).table.groupBy("rowBatchId").count()
        wh.append("stream_progress", wh.spark.createDataFrame([(b,) for b in batches], "rowBatchId int").join(
            inserted, "rowBatchId", "left").select("rowBatchId", F.coalesce("count", F.lit(0)).alias("inserted")))
        landed.unpersist()

    query = (stream.writeStream.foreachBatch(publish_micro_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_publish_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the staged sales of ``folder`` as a stream; the lines inserted over all batches."""
    wh = open_warehouse(spark, folder, root)
    stream = staged_stream(spark, table_path(folder, "sales_stg"))
    publish_stream(wh, stream, f"{wh.root}/_streams/publish_sales")
    batches = wh.table("stream_progress").select("rowBatchId")
    return wh.table("sales_fact").join(batches, "rowBatchId", "left_semi").select(*SALES_OUT)


def units_by_store_day(lines: DataFrame) -> DataFrame:
    """Units and lines per load batch, staged store number and sale date.

    Lines dated over 56 days before their batch's week are left out."""
    on_time = F.col("idCalender") >= F.date_sub(batch_first_day("rowBatchId"), LATENESS_DAYS)
    counted = lines.where(F.col("idStore").isNotNull() & F.col("idCalender").isNotNull() & F.col("unitsSold").isNotNull() & on_time)
    return counted.groupBy("rowBatchId", "idStore", "idCalender").agg(F.sum("unitsSold").alias("total_units"), F.count(F.lit(1)).alias("n_lines"))


def error_counts(lines: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales error rows per load batch, column and message."""
    errors = violations(resolve_sales(lines, stores, products, calendar), sales_rules(), REF_TABLE["sales_stg"])
    return errors.groupBy(F.col("refRowBatchId").alias("rowBatchId"), "refColumn", "error").agg(F.count(F.lit(1)).alias("n_errors"))


def count_stream(wh: Warehouse, stream: DataFrame, table: str, counts: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    """Keep ``table`` as the ``counts`` of all lines landed so far, one part for each load batch.

    ``counts`` takes distinct staged lines and returns one row per load batch and group.
    A replayed micro-batch changes nothing.
    """
    lines = f"{table}_lines"

    def recount(landed: DataFrame, epoch_id: int) -> None:
        landed = distinct_staged(landed).persist()
        batches = staged_batch_ids(landed)
        known = wh.table(lines).where(F.col("rowBatchId").isin(batches)).select("id") if wh.has(lines) else landed.select("id").limit(0)
        wh.append(lines, landed.join(known, "id", "left_anti"), part="rowBatchId")
        wh.replace_partitions(table, counts(wh.table(lines).where(F.col("rowBatchId").isin(batches))), part="rowBatchId")
        landed.unpersist()

    query = (stream.writeStream.foreachBatch(recount)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not wh.has(table):  # nothing has landed yet
        recount(wh.spark.createDataFrame([], stream.schema), 0)


def streaming_units_by_store_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the staged sales of ``folder`` into running units per store number and sale date."""
    wh = Warehouse(spark, root or fresh_folder(spark, "stream"))
    stream = staged_stream(spark, table_path(folder, "sales_stg"))
    count_stream(wh, stream, "units_by_store_day", units_by_store_day, f"{wh.root}/_streams/units")
    return wh.table("units_by_store_day").groupBy("idStore", "idCalender").agg(
        F.sum("total_units").alias("total_units"), F.sum("n_lines").alias("n_lines"))


def streaming_error_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the staged sales of ``folder`` into running error counts per batch and rule."""
    t = TableFolder(spark, folder)
    wh = Warehouse(spark, root or fresh_folder(spark, "stream"))
    stream = staged_stream(spark, table_path(folder, "sales_stg"))
    counts = lambda lines: error_counts(lines, t["store_dim"], t["product_dim"], t["calendar_days"])
    count_stream(wh, stream, "error_counts", counts, f"{wh.root}/_streams/errors")
    return wh.table("error_counts").select(F.col("rowBatchId").alias("refRowBatchId"), "refColumn", "error", "n_errors")
