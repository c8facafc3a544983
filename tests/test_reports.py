"""KPIs, tiles, profiles and refresh jobs against plain-Python sums over the marts and clean tables they read."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from chillgrid.plans import queries as q


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def table(spark, odd):
    """Rows of a query over the odd tables, run once."""
    seen = {}

    def rows(name):
        if name not in seen:
            seen[name] = getattr(q, name)(spark, odd).collect()
        return seen[name]

    return rows


def totals(rows, key, value):
    sums = defaultdict(float)
    for r in rows:
        sums[key(r)] += value(r) or 0
    return sums


def agree(found, want):
    """The rows of a query, as tuples, are the expected ones; floats may differ in their last digits."""
    order = lambda r: [(v is not None, str(v)) for v in r if not isinstance(v, float)]
    found, want = sorted(map(tuple, found), key=order), sorted(map(tuple, want), key=order)
    assert len(found) == len(want) > 0
    for f, w in zip(found, want, strict=True):
        assert f == tuple(pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v for v in w)


def in_order(rows, *columns):
    keys = [[(r[c] is None, r[c] if r[c] is not None else 0) for c in columns] for r in rows]
    assert keys == sorted(keys)


def test_sales_kpis(table):
    daily, day = table("sales_daily"), dt.date
    year = [r for r in daily if day(2025, 4, 1) <= r["business_date"] <= day(2026, 3, 31)]
    gross = totals(year, lambda r: (r["fiscal_year"], r["fiscal_quarter"], r["channel"]), lambda r: r["gross_sales"])
    agree(table("kpi_gross_sales"), [(*k, v) for k, v in gross.items()])
    in_order(table("kpi_gross_sales"), "fiscal_year", "fiscal_quarter", "channel")
    quarter = [r for r in daily if day(2025, 10, 1) <= r["business_date"] <= day(2025, 12, 31)]
    agree(table("kpi_units_sold"), [(r["business_date"], r["channel"], r["units_sold_eaches"]) for r in quarter])
    trend = totals(daily, lambda r: r["business_date"], lambda r: r["gross_sales"])
    agree(table("sales_daily_trend"), trend.items())
    in_order(table("sales_daily_trend"), "business_date")


def test_filtered_lists(table):
    day = dt.date
    weeks = [r for r in table("finance_reconciliation") if day(2025, 4, 1) <= r["week_ending"] <= day(2026, 3, 31)]
    months = [r for r in table("cold_chain_monthly") if day(2025, 4, 15) <= r["month"] <= day(2025, 12, 31)]
    for name, rows, order in (
        ("kpi_finance_reconciliation", weeks, ("week_ending", "channel")),
        ("kpi_cold_chain_excursion", months, ("month", "warehouse_code")),
        ("kpi_warehouse_cycle_time", table("warehouse_cycle_summary"), ("warehouse_code",)),
    ):
        agree(table(name), rows)
        in_order(table(name), *order)


def test_headlines(table):
    daily = table("sales_daily")
    sold = (sum(r["gross_sales"] for r in daily) / 1e7, float(sum(r["units_sold_eaches"] or 0 for r in daily)), sum(r["basket_count"] for r in daily))
    rate = statistics.fmean(r["excursion_rate_pct"] for r in table("cold_chain_monthly"))
    hours = statistics.median(r["median_cycle_minutes"] for r in table("warehouse_cycle_summary")) / 60
    agree(table("headline_sales_totals"), [sold])
    agree(table("headline_cycle_hours"), [(hours,)])
    agree(table("dashboard_headlines"), [(*sold, rate, hours)])


def test_refresh_jobs_publish_what_the_queries_return(table):
    for job, query in (("sales_marts_refresh", "sales_daily"), ("cold_chain_refresh", "cold_chain_monthly"), ("warehouse_cycle_refresh", "warehouse_cycle_summary")):
        agree(table(job), table(query))
    assert {r["result_set"]: r["rows"] for r in table("dashboard_refresh")} == {
        "dashboard_headlines": 1, "sales_daily_trend": len(table("sales_daily_trend")), "quality_list": 4,
        "finance_reconciliation_list": len(table("finance_reconciliation")), "cold_chain_excursion_list": len(table("cold_chain_monthly")),
        "warehouse_cycle_list": len(table("warehouse_cycle_summary")),
    }
