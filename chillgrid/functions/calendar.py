"""Fiscal calendar: April-start years labelled by the year they end in.

2025-04-01 falls in FY26 Q1, fiscal month 1; 2025-03-31 in FY25 Q4, month 12.
The calendar covers a fixed business range; dates outside it carry no fiscal
attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The business calendar the marts are defined over.
CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2026, 6, 30)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(d: Column | str) -> Column:
    """``FYyy`` where ``yy`` is the last two digits of the year the fiscal year ends in."""
    end_year = F.year(F.add_months(_col(d), 9))
    return F.concat(F.lit("FY"), F.lpad(F.pmod(end_year, F.lit(100)).cast("string"), 2, "0"))


def fiscal_month_no(d: Column | str) -> Column:
    """1 for April through 12 for March, as bigint."""
    return (F.pmod(F.month(_col(d)) - 4, F.lit(12)) + 1).cast("bigint")


def fiscal_quarter(d: Column | str) -> Column:
    """``Q1`` (April-June) through ``Q4`` (January-March)."""
    q = F.floor((fiscal_month_no(d) - 1) / 3) + 1
    return F.concat(F.lit("Q"), q.cast("string"))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, as bigint."""
    return F.weekofyear(_col(d)).cast("bigint")


def day_name(d: Column | str) -> Column:
    """Full English day name, such as ``Wednesday``."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0, as bigint."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), 1).otherwise(0).cast("bigint")


def in_calendar(d: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return _col(d).between(F.lit(start), F.lit(end))


def fiscal_attributes(
    d: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> list[Column]:
    """``fiscal_year, fiscal_quarter, fiscal_month_no, iso_week`` of a date, NULL outside the calendar.

    Computing the attributes in place gives the same rows as joining the
    calendar table, without a join.
    """
    inside = in_calendar(d, start, end)
    return [
        F.when(inside, fiscal_year(d)).alias("fiscal_year"),
        F.when(inside, fiscal_quarter(d)).alias("fiscal_quarter"),
        F.when(inside, fiscal_month_no(d)).alias("fiscal_month_no"),
        F.when(inside, iso_week(d)).alias("iso_week"),
    ]


def build_fiscal_calendar(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per calendar day with fiscal year, quarter, month, ISO week, day name and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        d,
        fiscal_year(d).alias("fiscal_year"),
        fiscal_quarter(d).alias("fiscal_quarter"),
        fiscal_month_no(d).alias("fiscal_month_no"),
        iso_week(d).alias("iso_week"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )
