"""Data-quality rules, repairs and gates for staged batches.

A rule is a column name, a predicate that is true on a bad row, and a message.
:func:`violations` evaluates any number of rules in one pass over a batch and
emits one error row per (row, broken rule), in the error log's layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utf16_length
from ..schemas import DIMENSION_LABEL, WIDTHS

NOT_AVAILABLE = "n/a"


@dataclass(frozen=True)
class Rule:
    column: str
    predicate: Column
    message: str


def null_rule(column: str) -> Rule:
    return Rule(column, F.col(column).isNull(), f"Invalid data: {column} is NULL")


def negative_or_null_rule(column: str) -> Rule:
    c = F.col(column)
    return Rule(column, c.isNull() | (c < 0), f"Invalid data: {column} is negative or NULL")


def too_long_rule(column: str, width: int) -> Rule:
    return Rule(column, utf16_length(column) > width, f"Invalid data: {column} is too long")


def unresolved_rule(column: str, resolved: str, dimension: str) -> Rule:
    return Rule(column, F.col(resolved).isNull(),
                f"Invalid data: {column} does not exist in {DIMENSION_LABEL[dimension]}")


def product_rules(check_width: bool = True) -> list[Rule]:
    rules = [negative_or_null_rule("cost"), negative_or_null_rule("price"), null_rule("name"), null_rule("category")]
    if check_width:
        rules += [too_long_rule("name", WIDTHS["product_stg"]["name"]),
                  too_long_rule("category", WIDTHS["product_stg"]["category"])]
    return rules


def store_rules(check_width: bool = True) -> list[Rule]:
    rules = [null_rule("name"), null_rule("city"), null_rule("location")]
    if check_width:
        rules += [too_long_rule(c, WIDTHS["store_stg"][c]) for c in ("name", "city", "location")]
    return rules


def sales_rules(full: bool = True) -> list[Rule]:
    """Rules over a resolved sales batch (see :func:`..lookup.resolve_sales`).

    ``full=False`` keeps only the two rules the legacy loader logs.
    """
    product = unresolved_rule("idProduct", "product_id", "product_dim")
    units = null_rule("unitsSold")
    if not full:
        return [product, units]
    return [product, unresolved_rule("idStore", "store_id", "store_dim"),
            unresolved_rule("idCalender", "datekey", "calendar_days"), units, null_rule("receipt"),
            too_long_rule("receipt", WIDTHS["sales_stg"]["receipt"])]


def inventory_rules() -> list[Rule]:
    return [unresolved_rule("idStore", "store_id", "store_dim"),
            unresolved_rule("idProduct", "product_id", "product_dim"), null_rule("inStock")]


def any_broken(rules: Sequence[Rule]) -> Column:
    """True on a row that breaks at least one of ``rules`` (NULL predicates count as kept)."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | F.coalesce(r.predicate, F.lit(False))
    return cond


def violations(df: DataFrame, rules: Sequence[Rule], ref_table: str,
               id_col: str = "id", batch_col: str = "rowBatchId") -> DataFrame:
    """Error rows (refTable, refColumn, refId, refRowBatchId, error), one per broken rule."""
    hits = F.array(*[F.when(r.predicate, F.struct(F.lit(r.column).alias("refColumn"),
                                                  F.lit(r.message).alias("error")))
                     for r in rules])
    return (df.select(F.col(id_col).cast("bigint").alias("refId"),
                      F.col(batch_col).cast("int").alias("refRowBatchId"),
                      F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit"))
            .select(F.lit(ref_table).alias("refTable"), F.col("_hit.refColumn").alias("refColumn"),
                    "refId", "refRowBatchId", F.col("_hit.error").alias("error")))


def repair_amounts(df: DataFrame, columns: Sequence[str] = ("cost", "price")) -> DataFrame:
    """NULL or negative amounts become 0, each column on its own; zero stays valid."""
    return df.withColumns({c: F.when(F.col(c).isNull() | (F.col(c) < 0), F.lit(0).cast(df.schema[c].dataType))
                           .otherwise(F.col(c)) for c in columns})


def repair_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL text becomes 'n/a'; empty and padded strings are kept as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(NOT_AVAILABLE)) for c in columns})


def product_gate() -> Column:
    """The loader's product quality gate, true on a failing row."""
    c, p = F.col("cost"), F.col("price")
    return (c.isNull() | p.isNull() | (c < 0) | (p < 0) | F.col("name").isNull() | F.col("category").isNull())


def store_gate() -> Column:
    return F.col("name").isNull() | F.col("city").isNull() | F.col("location").isNull()


def sales_gate() -> Column:
    """Over a batch resolved against products; the store test is not part of the gate."""
    return F.col("product_id").isNull() | F.col("unitsSold").isNull()
