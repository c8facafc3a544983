"""Change logs: current state and point-in-time version history.

Each log row is a full image with ``__op`` (I, U, D), ``__op_ts`` (change
instant) and ``__seq``. Time outranks sequence: the record with the latest
``__op_ts`` wins, then the greatest ``__seq``. A latest delete removes the
key; a delete stamped earlier than some update loses to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillgrid.functions import timefns
from chillgrid.operators.dedup import drop_tombstones, greatest_first, remaining, top1_per_key

CHANGE_COLUMNS = ("__op", "__op_ts", "__seq", "extract_date")

OUTLET_KEY = "outlet_code"
PRODUCT_KEY = "sku_code"
ORDER_KEY = "order_number"

# Attributes carried by each history version.
OUTLET_VERSION_ATTRS = (
    "outlet_name", "channel", "outlet_format", "city", "route_code", "warehouse_code",
    "credit_limit", "credit_terms_days", "status",
)
PRODUCT_VERSION_ATTRS = (
    "product_name", "category", "brand", "case_pack", "mrp", "list_price", "gst_rate_pct",
    "shelf_life_days", "is_chilled", "status",
)

_TS = "__op_instant"


def change_ordering(log: DataFrame, key: str) -> list:
    """Newest change first: instant, then sequence, then the other columns for determinism."""
    rest = remaining(log, [key, _TS, "__seq"])
    return [F.col(_TS).desc_nulls_last(), F.col("__seq").desc_nulls_last(), *greatest_first(rest)]


def with_instant(log: DataFrame) -> DataFrame:
    """``log`` with the instant of each change, as ``change_ordering`` and ``change_rank`` need it."""
    return log.withColumn(_TS, timefns.parse_instant("__op_ts"))


def change_rank(log: DataFrame, key: str) -> Column:
    """A value that is greater for a newer change, in the order of ``change_ordering``."""
    return F.struct(_TS, "__seq", *remaining(log, [key, _TS, "__seq"]))


def latest_changes(log: DataFrame, key: str) -> DataFrame:
    """The newest record per key, deletes included (the merge state of a change log)."""
    timed = with_instant(log)
    return top1_per_key(timed, [key], change_ordering(timed, key)).drop(_TS)


def current_state(log: DataFrame, key: str) -> DataFrame:
    """Live rows: the newest record per key unless it is a delete. All columns kept as read."""
    return drop_tombstones(latest_changes(log, key))


def history_versions(log: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Every version of each key with its validity interval ``[valid_from, valid_to)``.

    Of records sharing one change instant only the greatest ``__seq`` counts.
    Each counted non-delete record opens a version that the key's next
    counted record closes; a delete opens none.
    """
    timed = log.withColumn(_TS, timefns.parse_instant("__op_ts"))
    counted = top1_per_key(
        timed, [key, _TS], [F.col("__seq").desc_nulls_last(), *greatest_first(remaining(timed, [key, _TS, "__seq"]))]
    )
    nxt = F.lead(_TS).over(Window.partitionBy(key).orderBy(F.col(_TS).asc(), F.col("__seq").asc()))
    spans = counted.select("*", nxt.alias("valid_to"))
    return drop_tombstones(spans).select(
        key, *attrs, "__seq",
        F.col(_TS).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def order_value_by_source(current_orders: DataFrame) -> DataFrame:
    """Current orders per order month and source system: count, total and mean gross value."""
    month = F.trunc(F.try_to_date(F.col("order_date"), "yyyy-MM-dd"), "month")
    return current_orders.groupBy(month.alias("order_month"), "source_system").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value_gross").alias("order_value_gross"),
        F.avg("order_value_gross").alias("average_order_value"),
    )


def _history_sql(table: str, key: str, attrs: Sequence[str]) -> str:
    cols = ", ".join(attrs)
    return f"""
WITH r AS (
  SELECT *, CAST(__op_ts AS TIMESTAMPTZ) AS ts FROM {table}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {key}, CAST(__op_ts AS TIMESTAMPTZ) ORDER BY __seq DESC) = 1
),
v AS (SELECT *, LEAD(ts) OVER (PARTITION BY {key} ORDER BY ts, __seq) AS nxt FROM r)
SELECT {key}, {cols}, __seq, ts AT TIME ZONE 'UTC' AS valid_from, nxt AT TIME ZONE 'UTC' AS valid_to,
       nxt IS NULL AS is_current
FROM v WHERE __op <> 'D'
"""


# Reference SQL (DuckDB) for the outlet and product version histories.
OUTLET_HISTORY_VERSIONS_SQL = _history_sql("outlet_changes", OUTLET_KEY, OUTLET_VERSION_ATTRS)
PRODUCT_HISTORY_VERSIONS_SQL = _history_sql("product_changes", PRODUCT_KEY, PRODUCT_VERSION_ATTRS)
