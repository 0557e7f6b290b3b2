"""Calendar expressions for the date dimension and fact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyymmdd of a date or timestamp as an ``int``."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """The date a yyyymmdd key stands for."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def calendar_attributes(c: str | Column) -> list[Column]:
    """date_key, full_date, year, quarter, month, month_name, day_of_month of a date."""
    d = _col(c).cast("date")
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
    ]


def is_real_time(c: str | Column) -> Column:
    """True for a parsed time that is neither NULL nor the 1900-01-01 blank marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
