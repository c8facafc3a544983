"""Change-log merges and the incremental daily mart: order, resume, re-application."""

import pytest
from pyspark.sql import functions as F

from chillgrid.operators import cdc
from chillgrid.plans import incremental
from chillgrid.sources import schemas
from tests.conftest import d, rows
from tests.support import assert_same_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def order_log(spark):
    def rec(key, op, ts, seq, extract, value=1.0):
        return dict(order_number=key, outlet_code="O", warehouse_code="W", order_date="2025-01-01", __op=op,
                    __op_ts=ts, __seq=seq, extract_date=d(extract), order_value_gross=value)

    return rows(spark, schemas.ORDER_CHANGES, [
        rec("A", "I", "2025-01-01T01:00:00Z", 1, "2025-01-01"),
        rec("A", "U", "2025-01-02T01:00:00Z", 2, "2025-01-02", 2.0),
        # Filed two extracts late and older than what A already saw: must not win.
        rec("A", "U", "2025-01-01T05:00:00Z", 9, "2025-01-04", 99.0),
        rec("B", "I", "2025-01-01T02:00:00Z", 3, "2025-01-01"),
        rec("B", "D", "2025-01-03T00:00:00Z", 4, "2025-01-03"),
        # An older update of a deleted order arriving later: the order stays deleted.
        rec("B", "U", "2025-01-02T00:00:00Z", 5, "2025-01-05"),
        rec("C", "I", "2025-01-02T00:00:00Z", 6, "2025-01-02"),
        rec("C", "U", "2025-01-02T00:00:00Z", 7, "2025-01-02", 7.0),
        rec("C", "D", "2025-01-02T00:00:00Z", 8, "2025-01-05"),
    ])


def test_merge_equals_current_state(spark, tmp_path, order_log):
    out = incremental.apply_change_extracts(spark, order_log, "order_number", str(tmp_path / "t"))
    _same(out, cdc.current_state(order_log, "order_number"))
    assert {r["order_number"]: r["order_value_gross"] for r in out.collect()} == {"A": 2.0}


def test_merge_resumes_and_reapplies(spark, tmp_path, order_log):
    root = str(tmp_path / "t")
    first = order_log.where(F.col("extract_date") <= d("2025-01-02"))
    part = incremental.apply_change_extracts(spark, first, "order_number", root)
    _same(part, cdc.current_state(first, "order_number"))
    full = incremental.apply_change_extracts(spark, order_log, "order_number", root)
    again = incremental.apply_change_extracts(spark, order_log, "order_number", root)
    _same(full, cdc.current_state(order_log, "order_number"))
    _same(again, full)


def test_late_and_changed_extracts_are_merged(spark, tmp_path, order_log):
    root = str(tmp_path / "t")
    without = order_log.where(F.col("extract_date") != d("2025-01-02"))
    incremental.apply_change_extracts(spark, without, "order_number", root)
    late = incremental.apply_change_extracts(spark, order_log, "order_number", root)
    assert [r["order_value_gross"] for r in late.collect()] == [2.0]
    changed = order_log.withColumn("order_value_gross", F.when(F.col("__seq") == 2, 5.0).otherwise(F.col("order_value_gross")))
    assert [r["order_value_gross"] for r in incremental.apply_change_extracts(spark, changed, "order_number", root).collect()] == [5.0]


def test_table_after_every_extract(spark, tmp_path, data_root):
    """The table after each extract equals the current state of the log so far, in passes of one and of several extracts."""
    log = spark.read.schema(schemas.ORDER_CHANGES).parquet(f"{data_root}/odd/order_changes.parquet")
    days = [r[0] for r in log.select("extract_date").distinct().orderBy("extract_date").limit(7).collect()]
    root, upto = str(tmp_path / "t"), lambda day: log.where(F.col("extract_date") <= day)
    incremental.apply_change_extracts(spark, upto(days[1]), "order_number", root, parts=64, days_per_pass=1)
    before = incremental.CurrentTable(spark, root, log.schema, "order_number", 64).folders()
    incremental.apply_change_extracts(spark, upto(days[2]), "order_number", root, parts=64)
    table = incremental.CurrentTable(spark, root, log.schema, "order_number", 64)
    hit = {r[0] for r in log.where(F.col("extract_date") == days[2]).select(table.part()).distinct().collect()}
    assert {p for p, folder in table.folders().items() if before.get(p) != folder} == hit and len(hit) < 64
    incremental.apply_change_extracts(spark, upto(days[6]), "order_number", root, parts=64, days_per_pass=3)
    table = incremental.CurrentTable(spark, root, log.schema, "order_number", 64)
    for day in days:
        _same(table.rows(str(day)), cdc.current_state(upto(day), "order_number"))


def test_merge_resumes_after_a_stop(spark, tmp_path, order_log, monkeypatch):
    root, publish, merged = str(tmp_path / "t"), incremental.publish_table, []

    def stopping(df, table, *rest):
        folder = publish(df, table, *rest)
        merged.append(table)
        if len(merged) == 5:  # the records of the third extract are written, its commit is not
            raise KeyboardInterrupt
        return folder

    monkeypatch.setattr(incremental, "publish_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.apply_change_extracts(spark, order_log, "order_number", root, days_per_pass=1)
    stored = incremental.CurrentTable(spark, root, order_log.schema, "order_number")
    _same(stored.rows(), cdc.current_state(order_log.where(F.col("extract_date") <= d("2025-01-02")), "order_number"))
    _same(incremental.apply_change_extracts(spark, order_log, "order_number", root), cdc.current_state(order_log, "order_number"))
    stored = incremental.CurrentTable(spark, root, order_log.schema, "order_number")
    assert [day for _, _, day, _ in stored.commits] == [f"2025-01-0{i}" for i in range(1, 6)]
    for day in range(1, 6):
        _same(stored.rows(f"2025-01-0{day}"), cdc.current_state(order_log.where(F.dayofmonth("extract_date") <= day), "order_number"))


def _till_line(txn, landed, price, qty=1):
    """A line made up for the test, sold on 1 January."""
    return dict(txn_id=txn, txn_line_no=1, basket_id=f"B-{txn}", outlet_code="O", channel="GT", sku_code="S", event_ts="2025-01-01T06:00:00Z",
                qty=qty, uom="EA", unit_price=price, source_file="f", ingest_date=d(landed))


def test_stopped_pass_keeps_the_versions_it_replaced(spark, tmp_path, monkeypatch):
    """A pass done again after a stop still finds the version that stood on its first days."""
    raw = rows(spark, schemas.POS_LINES, [
        _till_line("L", "2025-01-01", 10.0), _till_line("M", "2025-01-02", 1.0), _till_line("L", "2025-01-03", 20.0),
    ])
    uom, root, publish, written = rows(spark, schemas.UOM_PACKS, []), str(tmp_path / "m"), incremental.publish_table, []
    incremental.incremental_sales_refresh(spark, raw.where(F.col("ingest_date") == d("2025-01-01")), uom, root)

    def stopping(df, table, *rest):
        written.append(table)
        if len(written) == 3:  # mart and lines are written, the pass is not listed as applied
            raise KeyboardInterrupt
        return publish(df, table, *rest)

    monkeypatch.setattr(incremental, "publish_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.incremental_sales_refresh(spark, raw, uom, root)
    monkeypatch.setattr(incremental, "publish_table", publish)
    incremental.incremental_sales_refresh(spark, raw, uom, root)
    gross = [incremental.daily_mart(spark, root, uom, after=d(f"2025-01-0{day}")).collect()[0]["gross_sales"] for day in (1, 2, 3)]
    assert gross == [10.0, 11.0, 21.0]
