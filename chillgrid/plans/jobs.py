"""Refresh jobs: build and publish layers in full, reading each published layer back.

Every job writes new versions of its tables (see ``sources.publish``) and
returns DataFrames over what it published. Writing a layer once and reading it
back cuts the lineage, so later marts do not recompute the dedup shuffles,
and a job that stops midway leaves the previous versions current.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillgrid.functions.calendar import build_fiscal_calendar
from chillgrid.operators import coldchain, kpis, pos, quality, sales, warehouse
from chillgrid.plans.layers import Layers
from chillgrid.session import run_id
from chillgrid.sources import files, landing
from chillgrid.sources.publish import publish_table, read_published
from chillgrid.sources.tables import RawFeeds


class EmptyInputError(RuntimeError):
    """A required input table has no rows, so the run stops before writing anything."""


@dataclass
class Publisher:
    """Publishes tables of one run under ``root`` with one shared version id."""

    spark: SparkSession
    root: str
    version: str

    def put(self, name: str, df: DataFrame) -> DataFrame:
        publish_table(df, f"{self.root}/{name}", self.version)
        return read_published(self.spark, f"{self.root}/{name}")

    def get(self, name: str) -> DataFrame:
        return read_published(self.spark, f"{self.root}/{name}")

    def put_all(self, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Publish independent tables at once: each write is its own Spark job, submitted
        from its own driver thread, so small writes do not wait for large ones."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(lambda n=name, f=build: self.put(n, f())) for name, build in tables.items()}
            return {name: fut.result() for name, fut in futures.items()}


def _publisher(spark: SparkSession, out_root: str, version: str | None) -> Publisher:
    return Publisher(spark, out_root.rstrip("/"), version or run_id())


def require_rows(**tables: DataFrame) -> None:
    """Stop when any named input is empty (reads at most one row of each)."""
    empty = [name for name, df in tables.items() if df.isEmpty()]
    if empty:
        raise EmptyInputError("empty input: " + ", ".join(sorted(empty)))


def sales_marts_refresh(spark: SparkSession, feeds: RawFeeds, out_root: str, version: str | None = None) -> DataFrame:
    """Publish pos_clean, sales_lines, sales_daily and finance_reconciliation; return the daily mart."""
    pub = _publisher(spark, out_root, version)
    lay = Layers(feeds)
    clean = pub.put("pos_clean", lay.pos_clean)
    lines = pub.put("sales_lines", sales.sales_lines(clean, feeds.uom_packs))
    daily = pub.put("sales_daily", sales.sales_daily(lines))
    trusted = sales.trusted_weekly_sales(feeds.finance_weekly, daily)
    pub.put("finance_reconciliation", sales.finance_reconciliation(feeds.finance_weekly, trusted))
    return daily


def cold_chain_refresh(spark: SparkSession, feeds: RawFeeds, out_root: str, version: str | None = None) -> DataFrame:
    """Publish telemetry_clean, cold_chain_trips and cold_chain_monthly; return the monthly mart."""
    pub = _publisher(spark, out_root, version)
    clean = pub.put("telemetry_clean", coldchain.telemetry_clean(feeds.reefer_readings))
    trips = pub.put("cold_chain_trips", coldchain.cold_chain_trips(clean))
    return pub.put("cold_chain_monthly", coldchain.cold_chain_monthly(trips, feeds.warehouses))


def warehouse_cycle_refresh(spark: SparkSession, feeds: RawFeeds, out_root: str, version: str | None = None) -> DataFrame:
    """Publish order_cycles and warehouse_cycle_summary; return the summary."""
    pub = _publisher(spark, out_root, version)
    cycles = pub.put("order_cycles", warehouse.order_cycles(feeds.wms_scans))
    return pub.put("warehouse_cycle_summary", warehouse.warehouse_cycle_summary(cycles, feeds.warehouses))


def master_data_refresh(spark: SparkSession, feeds: RawFeeds, out_root: str, version: str | None = None) -> DataFrame:
    """Publish the three current-state tables; return their live row counts."""
    pub = _publisher(spark, out_root, version)
    lay = Layers(feeds)
    names = ("current_outlets", "current_products", "current_orders")
    tables = pub.put_all({name: (lambda n=name: getattr(lay, n)) for name in names})
    counts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _one_row(**values: DataFrame) -> DataFrame:
    """Several one-row, one-column aggregates side by side, without a join."""
    stacked = None
    for name, df in values.items():
        part = df.select(F.col(df.columns[0]).cast("bigint").alias(name))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in values])


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def full_refresh(
    spark: SparkSession,
    feeds: RawFeeds,
    out_root: str,
    file_checks: DataFrame | None = None,
    version: str | None = None,
) -> DataFrame:
    """Stage, clean, build every mart and the quality report; return the one-row run summary.

    ``file_checks`` are the rows of a file audit, when the feeds passed one.
    Without an audit, the job stops before writing when till, telemetry or scan
    input is empty; audited files may be without rows. The quality report and the summary are also exported as header CSV.
    """
    if file_checks is None:
        require_rows(pos_lines=feeds.pos_lines, reefer_readings=feeds.reefer_readings, wms_scans=feeds.wms_scans)
    pub = _publisher(spark, out_root, version)
    lay = Layers(feeds)

    # Tables in one step depend only on tables published in earlier steps.
    t = pub.put_all({
        "pos_clean": lambda: lay.pos_clean,
        "telemetry_clean": lambda: lay.telemetry_clean,
        "current_outlets": lambda: lay.current_outlets,
        "current_products": lambda: lay.current_products,
        "current_orders": lambda: lay.current_orders,
        "order_cycles": lambda: warehouse.order_cycles(feeds.wms_scans),
        "fiscal_calendar": lambda: build_fiscal_calendar(spark),
        "uom_packs": lambda: feeds.uom_packs,
        "warehouses": lambda: feeds.warehouses,
        "carriers": lambda: feeds.carriers,
        "finance_weekly": lambda: feeds.finance_weekly,
    })
    clean_pos, clean_tel, cycles = t["pos_clean"], t["telemetry_clean"], t["order_cycles"]
    t = pub.put_all({
        "sales_lines": lambda: sales.sales_lines(clean_pos, feeds.uom_packs),
        "cold_chain_trips": lambda: coldchain.cold_chain_trips(clean_tel),
        "warehouse_cycle_summary": lambda: warehouse.warehouse_cycle_summary(cycles, feeds.warehouses),
    })
    lines, trips = t["sales_lines"], t["cold_chain_trips"]
    t = pub.put_all({
        "sales_daily": lambda: sales.sales_daily(lines),
        "cold_chain_monthly": lambda: coldchain.cold_chain_monthly(trips, feeds.warehouses),
    })
    daily = t["sales_daily"]

    def report_rows() -> DataFrame:
        rules = quality.business_rule_checks(
            quality.duplicate_pos_keys(feeds.pos_lines),
            quality.unresolved_uom_lines(lines),
            quality.null_temperature_readings(clean_tel),
            warehouse.incomplete_orders(feeds.wms_scans),
        )
        return quality.quality_report(*(([file_checks] if file_checks is not None else []) + [rules]))

    def summary_row() -> DataFrame:
        return _one_row(
            raw_pos_rows=_count(feeds.pos_lines),
            clean_pos_rows=_count(clean_pos),
            valid_sales_lines=_count(lines),
            observed_cold_chain_trips=_count(trips),
            complete_wms_orders=_count(cycles),
        )

    t = pub.put_all({
        "finance_reconciliation": lambda: sales.finance_reconciliation(
            feeds.finance_weekly, sales.trusted_weekly_sales(feeds.finance_weekly, daily)),
        "data_quality": report_rows,
        "pipeline_summary": summary_row,
    })
    report, summary = t["data_quality"], t["pipeline_summary"]
    files.export_report_csv(report, f"{pub.root}/exports/v={pub.version}/data_quality_report.csv")
    files.export_report_csv(summary, f"{pub.root}/exports/v={pub.version}/pipeline_summary.csv")
    return summary


def dashboard_refresh(spark: SparkSession, feeds: RawFeeds, out_root: str, version: str | None = None) -> DataFrame:
    """Publish every dashboard result set; return each set's name and row count.

    Sets: headline tiles, daily trend, reconciliation list, excursion list,
    cycle list and the quality list (business-rule rows).
    """
    pub = _publisher(spark, out_root, version)
    lay = Layers(feeds)
    marts = pub.put_all({
        "sales_daily": lambda: lay.sales_daily,
        "cold_chain_monthly": lambda: lay.cold_chain_monthly,
        "warehouse_cycle_summary": lambda: lay.warehouse_cycle_summary,
    })
    daily, monthly, summary = marts["sales_daily"], marts["cold_chain_monthly"], marts["warehouse_cycle_summary"]
    recon = sales.finance_reconciliation(feeds.finance_weekly, sales.trusted_weekly_sales(feeds.finance_weekly, daily))
    sets = {
        "dashboard_headlines": lambda: kpis.dashboard_headlines(
            kpis.headline_sales_totals(daily), kpis.headline_excursion_rate(monthly), kpis.headline_cycle_hours(summary)
        ),
        "sales_daily_trend": lambda: kpis.sales_daily_trend(daily),
        "finance_reconciliation_list": lambda: kpis.kpi_finance_reconciliation(recon),
        "cold_chain_excursion_list": lambda: kpis.kpi_cold_chain_excursion(monthly),
        "warehouse_cycle_list": lambda: kpis.kpi_warehouse_cycle_time(summary),
        "quality_list": lambda: kpis.quality_report_sorted(lay.business_rule_checks),
    }
    published = pub.put_all(sets)
    counts = None
    for name in sets:
        c = published[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result_set"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def landing_quality_report(
    spark: SparkSession,
    zone_root: str,
    uom_packs: DataFrame,
    out_root: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Audit a landing zone and add the business-rule checks over its readable data.

    File checks (unreadable footers, manifest reconciliation) come first, then
    the four rule rows; nothing is deduplicated. With ``out_root`` the report
    is published as ``data_quality`` and exported as header CSV.
    """
    audit = landing.audit_landing_zone(spark, zone_root)
    feeds = {k: v.drop("partition_date") for k, v in landing.load_audited_feeds(spark, zone_root, audit).items()}
    lines = sales.sales_lines(pos.pos_clean(pos.pos_staging(feeds["pos_lines"])), uom_packs)
    rules = quality.business_rule_checks(
        quality.duplicate_pos_keys(feeds["pos_lines"]),
        quality.unresolved_uom_lines(lines),
        quality.null_temperature_readings(coldchain.telemetry_clean(feeds["reefer_readings"])),
        warehouse.incomplete_orders(feeds["wms_scans"]),
    )
    report = quality.quality_report(audit.file_checks, rules)
    if out_root is None:
        return report
    pub = _publisher(spark, out_root, version)
    report = pub.put("data_quality", report)
    files.export_report_csv(report, f"{pub.root}/exports/v={pub.version}/data_quality_report.csv")
    return report


def run_from_tables(spark: SparkSession, data_dir: str, out_root: str, version: str | None = None) -> DataFrame:
    """The end-to-end job over a table folder: audit the event tables' files, then the full refresh of the readable ones."""
    feeds, file_checks = landing.read_audited_tables(spark, data_dir)
    return full_refresh(spark, feeds, out_root, file_checks, version)


def run_from_landing_zone(spark: SparkSession, zone_root: str, out_root: str, version: str | None = None) -> DataFrame:
    """The end-to-end job over a landing zone: audit, quarantine, then the full refresh.

    A missing manifest or a required feed without readable files stops the
    run before anything is written.
    """
    audit = landing.audit_landing_zone(spark, zone_root)
    feeds = landing.read_landing_zone(spark, zone_root, audit)
    return full_refresh(spark, feeds, out_root, audit.file_checks, version)
