"""Column expressions shared by the operators.  All are built-in Spark SQL, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of load batch 1; batch b covers the seven days from FIRST_BATCH_DAY + 7(b-1).
FIRST_BATCH_DAY = dt.date(2023, 1, 2)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, the unit of nvarchar widths (an emoji counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def business_number(key: Column | str) -> Column:
    """Read a text business key as an integer: spaces trimmed, leading zeros and a sign
    allowed.  Anything else (for example ``SKU-7`` or ``7.0``) reads as NULL."""
    trimmed = F.trim(key)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def iso_year_week(d: Column | str) -> Column:
    """ISO-8601 week label ``YYYY-WW``: ISO week-year, a hyphen, the two-digit ISO week."""
    d = F.col(d) if isinstance(d, str) else d
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def datekey_of(d: Column | str) -> Column:
    """Calendar key ``yyyyMMdd`` of a date, as an int."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def batch_first_day(batch: Column | str) -> Column:
    """First day of the week a load batch covers."""
    batch = F.col(batch) if isinstance(batch, str) else batch
    return F.date_add(F.lit(FIRST_BATCH_DAY), (batch - 1) * 7)


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, but fail the job on the first row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
