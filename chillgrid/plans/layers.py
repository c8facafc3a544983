"""The clean tables and marts of one pipeline run, built lazily from the raw feeds.

Each property is a lazy DataFrame plan; nothing runs until a caller writes
or collects it. Several marts share a layer (the clean till lines feed the
sales lines, the quality checks and the run summary), so jobs that write
more than one table read published layers back instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from chillgrid.functions import calendar
from chillgrid.operators import cdc, coldchain, kpis, pos, quality, sales, warehouse
from chillgrid.sources.tables import RawFeeds


class Layers:
    """Staging, clean, mart and check layers over one set of raw feeds."""

    def __init__(
        self,
        feeds: RawFeeds,
        calendar_start: dt.date = calendar.CALENDAR_START,
        calendar_end: dt.date = calendar.CALENDAR_END,
    ):
        self.feeds = feeds
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    # Till lines and sales.
    @cached_property
    def pos_staging(self) -> DataFrame:
        return pos.pos_staging(self.feeds.pos_lines)

    @cached_property
    def pos_clean(self) -> DataFrame:
        return pos.pos_clean(self.pos_staging)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return sales.sales_lines(self.pos_clean, self.feeds.uom_packs, self.calendar_start, self.calendar_end)

    @cached_property
    def sales_daily(self) -> DataFrame:
        return sales.sales_daily(self.sales_lines)

    @cached_property
    def trusted_weekly_sales(self) -> DataFrame:
        return sales.trusted_weekly_sales(self.feeds.finance_weekly, self.sales_daily)

    @cached_property
    def finance_reconciliation(self) -> DataFrame:
        return sales.finance_reconciliation(self.feeds.finance_weekly, self.trusted_weekly_sales)

    # Cold chain.
    @cached_property
    def telemetry_clean(self) -> DataFrame:
        return coldchain.telemetry_clean(self.feeds.reefer_readings)

    @cached_property
    def cold_chain_trips(self) -> DataFrame:
        return coldchain.cold_chain_trips(self.telemetry_clean)

    @cached_property
    def cold_chain_monthly(self) -> DataFrame:
        return coldchain.cold_chain_monthly(self.cold_chain_trips, self.feeds.warehouses)

    # Warehouse.
    @cached_property
    def order_cycles(self) -> DataFrame:
        return warehouse.order_cycles(self.feeds.wms_scans)

    @cached_property
    def warehouse_cycle_summary(self) -> DataFrame:
        return warehouse.warehouse_cycle_summary(self.order_cycles, self.feeds.warehouses)

    # Master data.
    @cached_property
    def current_outlets(self) -> DataFrame:
        return cdc.current_state(self.feeds.outlet_changes, cdc.OUTLET_KEY)

    @cached_property
    def current_products(self) -> DataFrame:
        return cdc.current_state(self.feeds.product_changes, cdc.PRODUCT_KEY)

    @cached_property
    def current_orders(self) -> DataFrame:
        return cdc.current_state(self.feeds.order_changes, cdc.ORDER_KEY)

    @cached_property
    def outlet_history_versions(self) -> DataFrame:
        return cdc.history_versions(self.feeds.outlet_changes, cdc.OUTLET_KEY, cdc.OUTLET_VERSION_ATTRS)

    @cached_property
    def product_history_versions(self) -> DataFrame:
        return cdc.history_versions(self.feeds.product_changes, cdc.PRODUCT_KEY, cdc.PRODUCT_VERSION_ATTRS)

    # Business-rule checks.
    @cached_property
    def duplicate_pos_keys(self) -> DataFrame:
        return quality.duplicate_pos_keys(self.feeds.pos_lines)

    @cached_property
    def unresolved_uom_lines(self) -> DataFrame:
        return quality.unresolved_uom_lines(self.sales_lines)

    @cached_property
    def null_temperature_readings(self) -> DataFrame:
        return quality.null_temperature_readings(self.telemetry_clean)

    @cached_property
    def incomplete_wms_orders(self) -> DataFrame:
        return warehouse.incomplete_orders(self.feeds.wms_scans)

    @cached_property
    def business_rule_checks(self) -> DataFrame:
        return quality.business_rule_checks(
            self.duplicate_pos_keys, self.unresolved_uom_lines,
            self.null_temperature_readings, self.incomplete_wms_orders,
        )

    # Dashboard tiles.
    @cached_property
    def headline_sales_totals(self) -> DataFrame:
        return kpis.headline_sales_totals(self.sales_daily)

    @cached_property
    def headline_excursion_rate(self) -> DataFrame:
        return kpis.headline_excursion_rate(self.cold_chain_monthly)

    @cached_property
    def headline_cycle_hours(self) -> DataFrame:
        return kpis.headline_cycle_hours(self.warehouse_cycle_summary)

    @cached_property
    def dashboard_headlines(self) -> DataFrame:
        return kpis.dashboard_headlines(
            self.headline_sales_totals, self.headline_excursion_rate, self.headline_cycle_hours
        )
