"""The training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with
the columns of the ``documents`` table.  The last returns the mixed training blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import decontaminate, mixture, near, quality, secrets
from stockroom.sources.stored import stored
from stockroom.sources.tables import read_table

#: Documents less likely good than this go.
LEAST_QUALITY = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier finds good."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, sf_dir, "labels")), LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near.keep_one(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of test items."""
    return _sized(decontaminate.remove_items(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return _sized(secrets.remove_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training blocks, drawn from the sources by their target weights."""
    return mixture.mix_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_poor),
    ("near copies", drop_copies),
    ("benchmarks", drop_benchmarks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
