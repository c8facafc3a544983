"""Named queries over a table folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per input table (``pos_lines.parquet``,
``reefer_readings.parquet`` and so on). Every query reads whole tables and
returns a lazy DataFrame; the session time zone is pinned to UTC first so
timestamps collect identically everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from chillgrid.operators import cdc, closing, integrity, kpis
from chillgrid.plans import incremental, jobs
from chillgrid.plans.layers import Layers
from chillgrid.session import job_root, pin_utc
from chillgrid.sources import files, landing
from chillgrid.sources.tables import read_raw_feeds

# Default analyst ranges, both ends inclusive.
GROSS_SALES_RANGE = (dt.date(2025, 4, 1), dt.date(2026, 3, 31))
UNITS_SOLD_RANGE = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
RECONCILIATION_RANGE = (dt.date(2025, 4, 1), dt.date(2026, 3, 31))
EXCURSION_RANGE = (dt.date(2025, 4, 15), dt.date(2025, 12, 31))


def layers(spark: SparkSession, data_dir: str) -> Layers:
    """The lazy pipeline layers over the tables in ``data_dir``."""
    pin_utc(spark)
    return Layers(read_raw_feeds(spark, data_dir))


def pos_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged till lines: sale instant, Kolkata wall clock, merged quantity, default unit; copies kept."""
    return layers(spark, data_dir).pos_staging


def pos_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One till line per transaction line: newest landing day, then greatest landing file."""
    return layers(spark, data_dir).pos_clean


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clean till lines with business date, fiscal period, gross, net and eaches."""
    return layers(spark, data_dir).sales_lines


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales mart per business date and channel."""
    return layers(spark, data_dir).sales_daily


def trusted_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart summed over each finance report week (seven days ending on the week end)."""
    return layers(spark, data_dir).trusted_weekly_sales


def finance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy finance report beside trusted sales, with variance in rupees and percent."""
    return layers(spark, data_dir).finance_reconciliation


def telemetry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reefer readings deduplicated, fast clocks corrected, temperatures in Celsius."""
    return layers(spark, data_dir).telemetry_clean


def cold_chain_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vehicle-route-day and warehouse with bounds, count, peak and breach flag."""
    return layers(spark, data_dir).cold_chain_trips


def cold_chain_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed trips, breached trips and excursion rate per month and warehouse."""
    return layers(spark, data_dir).cold_chain_monthly


def order_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First receive to last dispatch per order and warehouse, in minute boundaries crossed."""
    return layers(spark, data_dir).order_cycles


def warehouse_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete orders, exact median and mean cycle minutes per warehouse."""
    return layers(spark, data_dir).warehouse_cycle_summary


def current_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live outlets: newest change per outlet unless it is a delete."""
    return layers(spark, data_dir).current_outlets


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live products: newest change per SKU unless it is a delete."""
    return layers(spark, data_dir).current_products


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales-order headers: newest change per order unless it is a delete."""
    return layers(spark, data_dir).current_orders


def outlet_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlet version with its validity interval."""
    return layers(spark, data_dir).outlet_history_versions


def product_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product version with its validity interval."""
    return layers(spark, data_dir).product_history_versions


def order_value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order book per order month and source system."""
    return cdc.order_value_by_source(layers(spark, data_dir).current_orders)


def duplicate_pos_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till rows in excess of distinct transaction-line keys."""
    return layers(spark, data_dir).duplicate_pos_keys


def unresolved_uom_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid case lines whose SKU has no pack size."""
    return layers(spark, data_dir).unresolved_uom_lines


def null_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings without a Celsius temperature."""
    return layers(spark, data_dir).null_temperature_readings


def incomplete_wms_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders lacking an exact RECEIVE or DISPATCH scan anywhere."""
    return layers(spark, data_dir).incomplete_wms_orders


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four business-rule checks as quality rows."""
    return layers(spark, data_dir).business_rule_checks


def headline_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross in crore, eaches and summed daily basket counts."""
    return layers(spark, data_dir).headline_sales_totals


def headline_excursion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of the monthly per-warehouse excursion rates."""
    return layers(spark, data_dir).headline_excursion_rate


def headline_cycle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of the warehouse median cycle times, in hours."""
    return layers(spark, data_dir).headline_cycle_hours


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All headline tiles in one row."""
    return layers(spark, data_dir).dashboard_headlines


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross per business date across channels, in date order."""
    return kpis.sales_daily_trend(layers(spark, data_dir).sales_daily)


def kpi_gross_sales(
    spark: SparkSession, data_dir: str, start: dt.date = GROSS_SALES_RANGE[0], end: dt.date = GROSS_SALES_RANGE[1]
) -> DataFrame:
    """Gross by fiscal year, quarter and channel for business dates in range."""
    return kpis.kpi_gross_sales(layers(spark, data_dir).sales_daily, start, end)


def kpi_units_sold(
    spark: SparkSession, data_dir: str, start: dt.date = UNITS_SOLD_RANGE[0], end: dt.date = UNITS_SOLD_RANGE[1]
) -> DataFrame:
    """Eaches by business date and channel for business dates in range."""
    return kpis.kpi_units_sold(layers(spark, data_dir).sales_daily, start, end)


def kpi_finance_reconciliation(
    spark: SparkSession, data_dir: str,
    start: dt.date = RECONCILIATION_RANGE[0], end: dt.date = RECONCILIATION_RANGE[1],
) -> DataFrame:
    """Reconciliation rows for report weeks ending in range."""
    return kpis.kpi_finance_reconciliation(layers(spark, data_dir).finance_reconciliation, start, end)


def kpi_cold_chain_excursion(
    spark: SparkSession, data_dir: str, start: dt.date = EXCURSION_RANGE[0], end: dt.date = EXCURSION_RANGE[1]
) -> DataFrame:
    """Monthly excursion rows whose first-of-month date is in range."""
    return kpis.kpi_cold_chain_excursion(layers(spark, data_dir).cold_chain_monthly, start, end)


def kpi_warehouse_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle summary ordered by warehouse code."""
    return kpis.kpi_warehouse_cycle_time(layers(spark, data_dir).warehouse_cycle_summary)


# Jobs that publish tables. Their outputs go to a stable folder for the input
# below the shared root, so a rerun replaces the previous run's versions.


def _job(spark: SparkSession, name: str, data_dir: str):
    """The raw feeds of ``data_dir`` and the job's output folder below the shared root."""
    lay = layers(spark, data_dir)
    return lay.feeds, job_root(spark, name, data_dir)


def sales_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean till lines, sales lines, daily mart and reconciliation; return the daily mart."""
    feeds, root = _job(spark, "sales_marts_refresh", data_dir)
    return jobs.sales_marts_refresh(spark, feeds, root)


def cold_chain_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean telemetry, trips and the monthly mart; return the monthly mart."""
    feeds, root = _job(spark, "cold_chain_refresh", data_dir)
    return jobs.cold_chain_refresh(spark, feeds, root)


def warehouse_cycle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order cycles and the warehouse summary; return the summary."""
    feeds, root = _job(spark, "warehouse_cycle_refresh", data_dir)
    return jobs.warehouse_cycle_refresh(spark, feeds, root)


def master_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three current-state tables; return their row counts."""
    feeds, root = _job(spark, "master_data_refresh", data_dir)
    return jobs.master_data_refresh(spark, feeds, root)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the event files, publish every clean, reference and mart table and the quality report; return the run summary."""
    pin_utc(spark)
    return jobs.run_from_tables(spark, data_dir, job_root(spark, "full_refresh_run", data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every dashboard result set; return their names and row counts."""
    feeds, root = _job(spark, "dashboard_refresh", data_dir)
    return jobs.dashboard_refresh(spark, feeds, root)


def feed_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the till lines as day folders; one row per folder with the rows in its files."""
    feeds, root = _job(spark, "feed_partitioned_write", data_dir)
    files.write_partitioned_feed(feeds.pos_lines, landing.feed_root(root, "pos_transactions"), "ingest_date")
    inventory = landing.file_inventory(spark, root, ["pos_transactions"]).where("is_parquet")
    return inventory.groupBy(F.col("rel_dir").alias("partition")).agg(
        F.sum("row_count").cast("bigint").alias("row_count")
    )


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three event feeds as a landing zone and return the manifest recorded for it."""
    feeds, root = _job(spark, "build_manifest", data_dir)
    return landing.write_feeds(spark, feeds, root)


def feed_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed from a freshly built manifest, with a grand-total row."""
    return landing.feed_row_totals(build_manifest(spark, data_dir))


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order change log extract by extract into a current-orders table."""
    feeds, root = _job(spark, "order_changes_merge", data_dir)
    return incremental.apply_change_extracts(
        spark, feeds.order_changes, cdc.ORDER_KEY, root
    )


def outlet_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the outlet change log extract by extract into a current-outlets table."""
    feeds, root = _job(spark, "outlet_changes_merge", data_dir)
    return incremental.apply_change_extracts(
        spark, feeds.outlet_changes, cdc.OUTLET_KEY, root
    )


def incremental_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay till landings day by day into the daily mart, recomputing only touched dates.

    The tables lie in a folder named for the lines' content: a stopped replay
    goes on where it ended, and other lines start a new one.
    """
    feeds, root = _job(spark, "incremental_sales_refresh", data_dir)
    content = feeds.pos_lines.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64("*")))).first()
    return incremental.incremental_sales_refresh(spark, feeds.pos_lines, feeds.uom_packs, f"{root}/{content[0]}-{content[1]}")


def product_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the product change log extract by extract into a current-products table."""
    feeds, root = _job(spark, "product_changes_merge", data_dir)
    return incremental.apply_change_extracts(
        spark, feeds.product_changes, cdc.PRODUCT_KEY, root
    )


def sales_close_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross per business date and channel as known on the day, up to three days later, and now."""
    lay = layers(spark, data_dir)
    return closing.sales_close_completeness(lay.pos_staging, lay.feeds.uom_packs)


def finance_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legacy report row's gap to trusted sales: late landings, repeated lines and the rest."""
    lay = layers(spark, data_dir)
    return closing.finance_variance_bridge(lay.pos_staging, lay.feeds.uom_packs, lay.feeds.finance_weekly)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in the clean tables that their master tables lack, with the rows that hold them."""
    lay = layers(spark, data_dir)
    return integrity.missing_codes(
        {
            "sales_lines": (lay.sales_lines, ["outlet_code", "sku_code"]),
            "wms_scans": (lay.feeds.wms_scans.dropDuplicates(["scan_id"]), ["sku_code", "warehouse_code", "order_number"]),
            "telemetry_clean": (lay.telemetry_clean, ["warehouse_code"]),
            "current_orders": (lay.current_orders, ["outlet_code", "warehouse_code"]),
            "current_outlets": (lay.current_outlets, ["warehouse_code"]),
        },
        {
            "outlet_code": lay.current_outlets,
            "sku_code": lay.current_products,
            "warehouse_code": lay.feeds.warehouses,
            "order_number": lay.current_orders,
        },
    )
