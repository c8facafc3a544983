"""Hand-worked cases for sales, cold chain, warehouse cycles, change logs and the calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chillgrid.functions import calendar
from chillgrid.operators import cdc
from chillgrid.sources import schemas
from tests.conftest import d, rows


def _pos(txn, basket, channel, sku, ts, qty=None, units=None, uom=None, price=None, disc=None, ingest=None,
         src="f1"):
    return dict(txn_id=txn, txn_line_no=1, basket_id=basket, outlet_code="OUT1", channel=channel, sku_code=sku,
                event_ts=ts, qty=qty, quantity_units=units, uom=uom, unit_price=price, discount_amount=disc,
                source_file=src, ingest_date=d(ingest))


def _reading(device, vendor, firmware, wh, ts, value, unit):
    return dict(device_id=device, telemetry_vendor=vendor, firmware_version=firmware, vehicle_registration="VEH-" + device,
                route_code="R1", warehouse_code=wh, gateway_id="G1", reading_ts=ts, temp_value=value, temp_unit=unit,
                dt=d(ts[:10]))


def _scan(order, wh, kind, ts):
    return dict(scan_id=f"{order}-{kind}-{ts}-{wh}", warehouse_code=wh, event_type=kind, order_number=order,
                event_ts=ts, dt=d(ts[:10]))


def test_g4_change_log(spark):
    def rec(key, op, day, seq):
        return dict(outlet_code=key, outlet_name=f"{key}-{seq}", channel="GT", warehouse_code="WH01", __op=op,
                    __op_ts=f"2025-01-0{day}T00:00:00Z", __seq=seq, extract_date=d(f"2025-01-0{day}"))

    log = rows(spark, schemas.OUTLET_CHANGES, [
        rec("K1", "I", 1, 1), rec("K1", "D", 2, 2),
        rec("K2", "I", 1, 3), rec("K2", "U", 2, 4), rec("K2", "U", 2, 5),
        rec("K3", "U", 3, 6), dict(rec("K3", "U", 2, 7), extract_date=d("2025-01-09")),
        rec("K4", "I", 1, 8), rec("K4", "U", 2, 9), rec("K4", "D", 1, 99),
    ])
    current = {r["outlet_code"]: r["__seq"] for r in cdc.current_state(log, "outlet_code").collect()}
    assert current == {"K2": 5, "K3": 6, "K4": 9}
    versions = cdc.history_versions(log, "outlet_code", cdc.OUTLET_VERSION_ATTRS)
    k1 = versions.where("outlet_code = 'K1'").collect()
    assert len(k1) == 1 and not k1[0]["is_current"]
    # K4's delete shares its instant with the insert and, with the higher
    # sequence, is the one counted there; the later update reopens the key.
    k4 = versions.where("outlet_code = 'K4'").collect()
    assert [(r["__seq"], r["is_current"]) for r in k4] == [(9, True)]
    k2 = versions.where("outlet_code = 'K2'").orderBy("valid_from").collect()
    assert [(r["__seq"], r["is_current"]) for r in k2] == [(3, False), (5, True)]
    assert k2[0]["valid_to"] == k2[1]["valid_from"]
    k3 = versions.where("outlet_code = 'K3'").orderBy("valid_from").collect()
    assert [r["__seq"] for r in k3] == [7, 6]
    live = {r["outlet_code"] for r in versions.where("is_current").collect()}
    assert live == set(current)


@pytest.mark.parametrize("day,year,quarter,month,week,name", [
    ("2025-01-01", "FY25", "Q4", 10, 1, "Wednesday"),
    ("2025-03-31", "FY25", "Q4", 12, 14, "Monday"),
    ("2025-04-01", "FY26", "Q1", 1, 14, "Tuesday"),
    ("2025-12-29", "FY26", "Q3", 9, 1, "Monday"),
    ("2026-06-30", "FY27", "Q1", 3, 27, "Tuesday"),
])
def test_g6_fiscal_calendar(spark, day, year, quarter, month, week, name):
    cal = calendar.build_fiscal_calendar(spark).where(F.col("calendar_date") == d(day)).first()
    assert (cal["fiscal_year"], cal["fiscal_quarter"], cal["fiscal_month_no"], cal["iso_week"], cal["day_of_week"]) == (
        year, quarter, month, week, name)


def test_calendar_covers_business_range(spark):
    cal = calendar.build_fiscal_calendar(spark)
    assert cal.count() == 546
    assert cal.where("is_weekend = 1").count() == cal.where("day_of_week in ('Saturday', 'Sunday')").count()
