"""The date dimension: generating it, and checking a calendar the caller filled.

``datekey`` is ``yyyyMMdd``; ``monthName`` is the full English month name;
``YYYY_MM`` is ``yyyy-MM``; ``week`` is the ISO-8601 week and ``yearWeek`` the ISO
week-year, a hyphen and the two-digit week (so 2023-01-01 is ``2022-52``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import datekey_of, iso_year_week

CALENDAR_COLUMNS = ("datekey", "year", "monthNo", "monthName", "YYYY_MM", "week", "yearWeek")


def calendar_values(d: Column) -> dict[str, Column]:
    """The calendar attributes the definition gives a date."""
    return {
        "datekey": datekey_of(d),
        "year": F.year(d),
        "monthNo": F.month(d),
        "monthName": F.date_format(d, "MMMM"),
        "YYYY_MM": F.date_format(d, "yyyy-MM"),
        "week": F.weekofyear(d),
        "yearWeek": iso_year_week(d),
    }


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    values = calendar_values(F.col("date"))
    return days.select(values["datekey"].alias("datekey"), "date",
                       *[values[c].alias(c) for c in CALENDAR_COLUMNS[1:]])


def check_calendar(calendar: DataFrame) -> DataFrame:
    """Every calendar value that differs from the definition for its date, or is NULL,
    plus one row per date listed on more than one row."""
    expected = calendar_values(F.col("date"))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("given"),
                               expected[c].cast("string").alias("expected")) for c in CALENDAR_COLUMNS])
    wrong = (calendar.select("datekey", "date", F.explode(cells).alias("cell"))
             .select("datekey", "date", "cell.*")
             .where(F.col("given").isNull() | ~F.col("given").eqNullSafe(F.col("expected"))))
    repeated = (calendar.where(F.col("date").isNotNull()).groupBy("date")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("datekey").alias("datekey"))
                .where(F.col("_n") > 1)
                .select("datekey", "date", F.lit("date").alias("column"), F.col("date").cast("string").alias("given"),
                        F.lit(None).cast("string").alias("expected")))
    return wrong.unionByName(repeated)
