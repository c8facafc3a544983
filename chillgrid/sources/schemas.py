"""Declared schemas of every feed, change log and lookup.

Feeds are read with these superset schemas rather than with one file's
footer, so files written in an older or newer layout line up by column name
and a column missing from a file reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "TINYINT": T.ByteType(), "SMALLINT": T.ShortType(),
    "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(), "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat, all-nullable schema from ``name TYPE, name TYPE, ...``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Till lines. Lines landed before the layout change carry ``qty``; later lines
# carry ``quantity_units``, ``uom`` and ``loyalty_id`` instead.
POS_LINES = _schema(
    "txn_id STRING, txn_line_no SMALLINT, basket_id STRING, outlet_code STRING, "
    "channel STRING, sku_code STRING, event_ts STRING, qty INT, quantity_units INT, "
    "uom STRING, unit_price DOUBLE, discount_amount DOUBLE, tax_amount DOUBLE, "
    "payment_mode STRING, till_id SMALLINT, cashier_id STRING, promo_code STRING, "
    "loyalty_id STRING, source_file STRING, ingest_date DATE"
)

REEFER_READINGS = _schema(
    "device_id STRING, telemetry_vendor STRING, firmware_version STRING, "
    "vehicle_registration STRING, route_code STRING, warehouse_code STRING, "
    "gateway_id STRING, reading_ts STRING, temp_value DOUBLE, temp_unit STRING, "
    "humidity_pct DOUBLE, door_open_flag TINYINT, gps_lat DOUBLE, gps_lon DOUBLE, "
    "battery_pct DOUBLE, dt DATE"
)

WMS_SCANS = _schema(
    "scan_id STRING, warehouse_code STRING, event_type STRING, order_number STRING, "
    "sku_code STRING, batch_id STRING, qty_cases SMALLINT, pallet_id STRING, "
    "dock_door TINYINT, operator_id STRING, handheld_device STRING, event_ts STRING, dt DATE"
)

_CHANGE_COLUMNS = "__op STRING, __op_ts STRING, __seq BIGINT, extract_date DATE"

ORDER_CHANGES = _schema(
    "order_number STRING, outlet_code STRING, warehouse_code STRING, route_code STRING, "
    "order_date STRING, requested_delivery_date STRING, order_status STRING, "
    "line_count SMALLINT, order_value_gross DOUBLE, discount_amount DOUBLE, "
    "tax_amount DOUBLE, source_system STRING, " + _CHANGE_COLUMNS
)

OUTLET_CHANGES = _schema(
    "outlet_code STRING, outlet_name STRING, channel STRING, outlet_format STRING, "
    "city STRING, route_code STRING, warehouse_code STRING, credit_limit DOUBLE, "
    "credit_terms_days BIGINT, gst_number STRING, status STRING, " + _CHANGE_COLUMNS
)

PRODUCT_CHANGES = _schema(
    "sku_code STRING, product_name STRING, category STRING, brand STRING, "
    "case_pack BIGINT, mrp DOUBLE, list_price DOUBLE, gst_rate_pct DOUBLE, "
    "shelf_life_days BIGINT, is_chilled BIGINT, status STRING, " + _CHANGE_COLUMNS
)

UOM_PACKS = _schema(
    "sku_code STRING, eaches_per_case BIGINT, base_uom STRING, case_uom STRING"
)

WAREHOUSES = _schema(
    "warehouse_code STRING, warehouse_name STRING, city STRING, region_name STRING, "
    "timezone STRING, chilled_capacity_pallets BIGINT"
)

CARRIERS = _schema(
    "carrier_id STRING, carrier_name STRING, mode STRING, sla_hours BIGINT, rate_per_km DOUBLE"
)

FINANCE_WEEKLY = _schema(
    "week_ending DATE, channel STRING, gross_sales_inr DOUBLE, units_sold BIGINT, "
    "basket_count BIGINT, prepared_by STRING, note STRING"
)

MANIFEST = _schema(
    "feed STRING, partition STRING, file_count BIGINT, row_count BIGINT, bytes BIGINT"
)

QUALITY_RESULT = _schema(
    "check_name STRING, feed STRING, partition STRING, status STRING, "
    "expected BIGINT, actual BIGINT, details STRING"
)

TABLES: dict[str, T.StructType] = {
    "pos_lines": POS_LINES,
    "reefer_readings": REEFER_READINGS,
    "wms_scans": WMS_SCANS,
    "order_changes": ORDER_CHANGES,
    "outlet_changes": OUTLET_CHANGES,
    "product_changes": PRODUCT_CHANGES,
    "uom_packs": UOM_PACKS,
    "warehouses": WAREHOUSES,
    "carriers": CARRIERS,
    "finance_weekly": FINANCE_WEEKLY,
}

# Landing-zone feed folder for each event table, and the column that names its
# day folders.
FEED_FOLDERS = {
    "pos_lines": ("pos_transactions", "ingest_date"),
    "reefer_readings": ("reefer_telemetry", "dt"),
    "wms_scans": ("wms_scan_events", "dt"),
}

# Change-log folders under ``raw/erp_cdc``; each is split by ``extract_date``.
CHANGE_LOG_FOLDERS = {
    "outlet_changes": "outlet_master",
    "product_changes": "product_master",
    "order_changes": "sales_order_header",
}

# Lookup CSV files under ``reference``.
LOOKUP_FILES = {
    "uom_packs": "uom_conversion.csv",
    "warehouses": "warehouse_master.csv",
    "carriers": "carrier_master.csv",
    "finance_weekly": "legacy_finance_weekly_report.csv",
}

REQUIRED_FEEDS = ("pos_transactions", "reefer_telemetry", "wms_scan_events")
