"""Analyst KPI queries and dashboard result sets over the marts.

Headline tiles reproduce the dashboard's roll-ups of roll-ups on purpose:
baskets are summed daily counts, the excursion rate is a plain mean of
month-warehouse rates and the cycle time is a median of warehouse medians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRORE = 10_000_000.0


def filter_date_range(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end]``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def _sorted(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def kpi_gross_sales(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Gross sales by fiscal year, quarter and channel for business dates in range."""
    rows = filter_date_range(daily, "business_date", start, end)
    agg = rows.groupBy("fiscal_year", "fiscal_quarter", "channel").agg(F.sum("gross_sales").alias("gross_sales"))
    return _sorted(agg, "fiscal_year", "fiscal_quarter", "channel")


def kpi_units_sold(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Eaches by business date and channel for business dates in range."""
    rows = filter_date_range(daily, "business_date", start, end)
    agg = rows.groupBy("business_date", "channel").agg(F.sum("units_sold_eaches").alias("units_sold_eaches"))
    return _sorted(agg, "business_date", "channel")


def kpi_finance_reconciliation(recon: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Reconciliation rows for report weeks ending in range, by week and channel."""
    return _sorted(filter_date_range(recon, "week_ending", start, end), "week_ending", "channel")


def kpi_cold_chain_excursion(monthly: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Monthly excursion rows whose first-of-month date is in range, by month and warehouse."""
    return _sorted(filter_date_range(monthly, "month", start, end), "month", "warehouse_code")


def kpi_warehouse_cycle_time(summary: DataFrame) -> DataFrame:
    """The cycle summary ordered by warehouse code."""
    return _sorted(summary, "warehouse_code")


def quality_report_sorted(report: DataFrame) -> DataFrame:
    """Quality rows ordered by status, feed and partition."""
    return _sorted(report, "status", "feed", "partition")


def sales_daily_trend(daily: DataFrame) -> DataFrame:
    """Gross per business date across channels, in date order."""
    agg = daily.groupBy("business_date").agg(F.sum("gross_sales").alias("gross_sales"))
    return _sorted(agg, "business_date")


def headline_sales_totals(daily: DataFrame) -> DataFrame:
    """Total gross in crore, total eaches and summed daily basket counts; 0 when empty."""
    return daily.agg(
        (F.coalesce(F.sum("gross_sales"), F.lit(0.0)) / CRORE).alias("gross_sales_crore"),
        F.coalesce(F.sum("units_sold_eaches"), F.lit(0.0)).cast("double").alias("units_sold_eaches"),
        F.coalesce(F.sum("basket_count"), F.lit(0)).cast("bigint").alias("basket_count"),
    )


def headline_excursion_rate(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the month-warehouse excursion rates; 0 when empty."""
    return monthly.agg(F.coalesce(F.avg("excursion_rate_pct"), F.lit(0.0)).alias("excursion_rate_pct"))


def headline_cycle_hours(summary: DataFrame) -> DataFrame:
    """Median of the warehouse median cycle minutes, in hours; 0 when empty."""
    return summary.agg(
        (F.coalesce(F.median("median_cycle_minutes"), F.lit(0.0)) / 60.0).cast("double").alias("median_cycle_hours")
    )


def dashboard_headlines(totals: DataFrame, excursion: DataFrame, cycle: DataFrame) -> DataFrame:
    """The three one-row headline results side by side in one row.

    The rows are stacked and folded with ``max``, which keeps each tile's
    only value, so no join is needed.
    """
    cols = ["gross_sales_crore", "units_sold_eaches", "basket_count", "excursion_rate_pct", "median_cycle_hours"]
    stacked = totals.unionByName(excursion, allowMissingColumns=True).unionByName(cycle, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
