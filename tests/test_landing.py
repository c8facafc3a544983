"""File audit on real files: readability, manifest reconciliation, quarantine, gate."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from chillgrid.operators import quality
from chillgrid.sources import files, landing, schemas
from tests.conftest import d, rows


def _scans(spark, n, day):
    recs = [dict(scan_id=f"S{day}-{i}", warehouse_code="WH01", event_type="PICK", order_number=f"O{i}",
                 event_ts=f"{day} 10:00:00", dt=d(day)) for i in range(n)]
    return rows(spark, schemas.WMS_SCANS, recs).drop("dt")


def _write_file(spark, df, folder, name):
    """One Parquet file of ``df`` at ``folder/name`` (written by Spark, then moved into place)."""
    tmp = folder + "__tmp_" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(tmp, part), os.path.join(folder, name))
    shutil.rmtree(tmp)


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    """Six partitions of the scan feed, as in the audit's worked case; 5 rows per good file."""
    root = str(tmp_path_factory.mktemp("zone"))
    feed = f"{root}/raw/wms_scan_events"
    days = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05", "2025-01-06"]
    for i, day in enumerate(days):
        folder = f"{feed}/dt={day}"
        if i == 4:
            continue  # listed in the manifest, folder missing
        _write_file(spark, _scans(spark, 5, day), folder, "part-0.parquet")
        if i in (0, 3):
            _write_file(spark, _scans(spark, 5, day).withColumn("scan_id", F.concat("scan_id", F.lit("b"))), folder, "part-1.parquet")
        if i == 3:
            _write_file(spark, _scans(spark, 5, day).withColumn("scan_id", F.concat("scan_id", F.lit("c"))), folder, "part-2.parquet")
        if i == 1:
            good = f"{folder}/part-1.parquet"
            _write_file(spark, _scans(spark, 5, day), folder, "part-1.parquet")
            with open(good, "rb") as fh:
                data = fh.read()
            with open(good, "wb") as fh:
                fh.write(data[: int(len(data) * 0.72)])  # truncated on purpose
        if i == 2:
            open(f"{folder}/part-1.parquet", "wb").close()  # zero bytes on purpose
    # The other two required feeds, one good file each.
    for feed_name in ("pos_transactions", "reefer_telemetry"):
        _write_file(spark, _scans(spark, 1, "2025-01-01"), f"{root}/raw/{feed_name}/dt=2025-01-01", "part-0.parquet")
    manifest = spark.createDataFrame(
        [("wms_scan_events", f"dt={day}", 2, 10, 0) for day in days[:5]]
        + [("pos_transactions", "dt=2025-01-01", 1, 1, 0), ("reefer_telemetry", "dt=2025-01-01", 1, 1, 0)],
        "feed string, partition string, file_count bigint, row_count bigint, bytes bigint",
    )
    landing.write_manifest(manifest, root)
    return root


def test_audit_worked_case(spark, zone):
    audit = landing.audit_landing_zone(spark, zone, gate=False)
    unreadable = audit.readable_check.collect()
    assert sorted(r["partition"] for r in unreadable) == ["dt=2025-01-02", "dt=2025-01-03"]
    assert all(r["status"] == "FAIL" and r["expected"] is None for r in unreadable)
    assert all(r["details"].startswith("part-1.parquet: ") for r in unreadable)
    recon = {r["partition"]: r for r in audit.reconciliation.where("feed = 'wms_scan_events'").collect()}
    assert set(recon) == {f"dt=2025-01-0{i}" for i in range(1, 6)}
    assert (recon["dt=2025-01-01"]["status"], recon["dt=2025-01-01"]["actual"]) == ("PASS", 10)
    assert (recon["dt=2025-01-02"]["status"], recon["dt=2025-01-02"]["actual"]) == ("FAIL", 5)
    assert (recon["dt=2025-01-03"]["status"], recon["dt=2025-01-03"]["actual"]) == ("FAIL", 5)
    assert (recon["dt=2025-01-04"]["status"], recon["dt=2025-01-04"]["actual"]) == ("FAIL", 15)
    assert (recon["dt=2025-01-05"]["status"], recon["dt=2025-01-05"]["actual"]) == ("FAIL", 0)
    assert recon["dt=2025-01-02"]["details"] == "files expected=2, found=2, readable=1"
    completeness = quality.partition_completeness(audit.reconciliation).where("feed = 'wms_scan_events'").first()
    assert completeness["completeness_pct"] == pytest.approx(20.0)


def test_quarantine_keeps_readable_siblings(spark, zone):
    audit = landing.audit_landing_zone(spark, zone, gate=False)
    df = landing.quarantine_read(spark, zone, "wms_scan_events", audit.inventory, schemas.WMS_SCANS, "dt")
    per_day = {r["dt"]: r["count"] for r in df.groupBy("dt").count().collect()}
    assert per_day == {d("2025-01-01"): 10, d("2025-01-02"): 5, d("2025-01-03"): 5, d("2025-01-04"): 15,
                       d("2025-01-06"): 5}


def test_gate_and_missing_manifest(spark, zone, tmp_path):
    counts = landing.audit_landing_zone(spark, zone).readable_counts
    assert {r["feed"]: r["readable_files"] for r in counts.collect()}["wms_scan_events"] == 8
    with pytest.raises(FileNotFoundError):
        landing.read_manifest(spark, str(tmp_path))
    empty = spark.createDataFrame([("pos_transactions", 0), ("reefer_telemetry", 3)], "feed string, readable_files bigint")
    with pytest.raises(quality.MissingFeedError, match="pos_transactions"):
        quality.check_required_feeds(empty)


def test_partitioned_write_round_trip(spark, tmp_path, data_root):
    pos = spark.read.schema(schemas.POS_LINES).parquet(f"{data_root}/sf0.001/pos_lines.parquet")
    root = str(tmp_path / "pos_transactions")
    files.write_partitioned_feed(pos, root, "ingest_date")
    folder = files.write_partitioned_feed(pos, root, "ingest_date")
    back = files.read_partitioned_feed(spark, root, schemas.POS_LINES)
    assert back.exceptAll(pos).count() == 0 and pos.exceptAll(back).count() == 0
    sample = [f for f in os.listdir(folder) if f.startswith("ingest_date=")][0]
    inner = [f for f in os.listdir(f"{folder}/{sample}") if f.endswith(".parquet")][0]
    assert "ingest_date" not in spark.read.parquet(f"{folder}/{sample}/{inner}").columns


def test_stopped_write_keeps_the_earlier_feed(spark, tmp_path):
    """A write that stops midway, here by a failing row, changes nothing for readers; the next one replaces the feed."""
    root = str(tmp_path / "raw" / "wms_scan_events")
    scans = _scans(spark, 4, "2025-01-01").withColumn("dt", F.lit(d("2025-01-01")))
    broken = scans.withColumn("scan_id", F.when(F.col("order_number") == "O3", F.raise_error(F.lit("stopped"))).otherwise(F.col("scan_id")))
    _write_file(spark, scans.drop("dt"), f"{root}/v=0/dt=2025-01-01", "part-0.parquet")  # what a first write may leave behind
    with pytest.raises(FileNotFoundError):
        files.read_partitioned_feed(spark, root, schemas.WMS_SCANS)
    assert landing.file_inventory(spark, str(tmp_path), ["wms_scan_events"]).count() == 0
    files.write_partitioned_feed(scans, root, "dt")
    with pytest.raises(Exception, match="stopped"):
        files.write_partitioned_feed(broken, root, "dt")
    assert files.read_partitioned_feed(spark, root, schemas.WMS_SCANS).count() == 4
    files.write_partitioned_feed(scans.limit(1), root, "dt")
    assert files.read_partitioned_feed(spark, root, schemas.WMS_SCANS).count() == 1
    assert landing.build_manifest(landing.file_inventory(spark, str(tmp_path), ["wms_scan_events"])).first()["row_count"] == 1


def test_writer_refuses_foreign_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a dataset")
    df = spark.range(3).withColumn("dt", F.lit(d("2025-01-01")))
    with pytest.raises(FileExistsError):
        files.write_partitioned_feed(df, str(tmp_path), "dt")


def test_lookup_csv_round_trip(spark, tmp_path):
    # Text values made up for the test: commas, quotes, a line break and padding.
    fin = rows(spark, schemas.FINANCE_WEEKLY, [
        dict(week_ending=d("2025-01-01"), channel="GT", gross_sales_inr=12345678.91, units_sold=5, basket_count=2,
             prepared_by="Finance, MIS", note='said "as published"\nsecond line'),
        dict(week_ending=d("2025-01-08"), channel="MT", gross_sales_inr=0.5, units_sold=0, basket_count=0,
             prepared_by="  padded  ", note=None),
    ])
    path = str(tmp_path / "finance.csv")
    files.write_lookup_csv(fin, path)
    back = files.read_lookup_csv(spark, path, schemas.FINANCE_WEEKLY)
    assert back.exceptAll(fin).count() == 0 and fin.exceptAll(back).count() == 0


def test_single_files_read_like_folders(spark, tmp_path, data_root):
    scans = spark.read.schema(schemas.WMS_SCANS).parquet(f"{data_root}/sf0.001/wms_scans.parquet")
    root = str(tmp_path / "wms")
    root = files.write_partitioned_feed(scans, root, "dt")
    paths = sorted(
        os.path.join(root, day, f)
        for day in os.listdir(root) if day.startswith("dt=")
        for f in os.listdir(os.path.join(root, day)) if f.endswith(".parquet")
    )
    by_folder = files.read_partitioned_feed(spark, root, schemas.WMS_SCANS, partition_date_from="dt")
    by_file = files.read_partitioned_feed(spark, root, schemas.WMS_SCANS, paths, partition_date_from="dt")
    assert by_file.exceptAll(by_folder).count() == 0 and by_folder.exceptAll(by_file).count() == 0
    assert by_folder.where("partition_date != dt").count() == 0
    assert by_folder.count() == scans.count()


def test_damage_anywhere_below_a_feed_is_set_aside(spark, tmp_path):
    """Damaged files in a subfolder, under the feed root and with a hidden name; readable ones beside them are read."""
    root = tmp_path / "raw" / "pos_transactions"
    for place, n in (("d=1", 3), ("d=2", 4), ("d=2/late", 5)):
        spark.range(n).coalesce(1).write.parquet(str(root / place / "x"))
        part = next((root / place / "x").glob("part-*.parquet"))
        part.rename(root / place / "good.parquet")
    (root / "good.parquet").write_bytes((root / "d=1" / "good.parquet").read_bytes())
    for bad in ("bad.parquet", "d=2/late/bad.parquet", "d=2/_bad.parquet"):
        (root / bad).write_bytes(b"not a table file, made up for the test")
    inventory = landing.file_inventory(spark, str(tmp_path), ["pos_transactions"]).cache()
    files = landing.parquet_files(inventory)
    assert {r["file_name"] for r in files.where("not readable").collect()} == {"bad.parquet", "_bad.parquet"}
    paths = landing.readable_paths(inventory, str(root))
    assert spark.read.schema("id long").parquet(*paths).count() == 3 + 4 + 5 + 3


def test_lookup_csv_keeps_empty_text(spark, tmp_path):
    from chillgrid.sources import files

    df = spark.createDataFrame([(1, ""), (2, None), (3, ' a,"b"\n'), (4, '""')], "k int, v string")
    files.write_lookup_csv(df, f"{tmp_path}/lookup")
    files.export_report_csv(df, f"{tmp_path}/report")
    for name in ("lookup", "report"):
        found = {r["k"]: r["v"] for r in files.read_lookup_csv(spark, f"{tmp_path}/{name}", df.schema).collect()}
        assert found == {1: "", 2: None, 3: ' a,"b"\n', 4: '""'}


def test_files_with_hidden_names_are_read(spark, tmp_path):
    """Spark skips names that start with an underscore or a dot; their rows are loaded all the same, in both layouts."""
    folder = str(tmp_path / "raw" / "wms_scan_events" / "dt=2025-01-02")
    _write_file(spark, _scans(spark, 3, "2025-01-02"), folder, "a.parquet")
    _write_file(spark, _scans(spark, 4, "2025-01-02").drop("operator_id", "qty_cases"), folder, "_b.parquet")
    _write_file(spark, _scans(spark, 5, "2025-01-02").select("dock_door", "scan_id", "event_ts"), folder, ".c.parquet")
    inventory = landing.file_inventory(spark, str(tmp_path), ["wms_scan_events"])
    found = landing.quarantine_read(spark, str(tmp_path), "wms_scan_events", inventory, schemas.WMS_SCANS, "dt")
    assert found.schema == schemas.WMS_SCANS and found.where(F.col("dt") == d("2025-01-02")).count() == 12
    assert found.where("event_ts is not null and scan_id is not null").count() == 12


def test_event_table_without_files_stops_the_refresh(spark, tmp_path, data_root):
    for table in ("pos_lines", "reefer_readings"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    (tmp_path / "wms_scans.parquet").mkdir()
    with pytest.raises(quality.MissingFeedError, match="wms_scan_events"):
        landing.read_audited_tables(spark, str(tmp_path))


def test_large_day_is_written_in_shares_that_fit_in_memory(spark, tmp_path):
    """About 45 MB of rows of one day go to several tasks, and a small day stays in one file."""
    day = F.when(F.col("id") < 5, "2025-01-02").otherwise("2025-01-01").alias("dt")
    df = spark.range(0, 1_000_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("mark"), day)
    folder = files.write_partitioned_feed(df, str(tmp_path / "feed"), "dt")
    found = {r[0].isoformat(): r[1:] for r in spark.read.parquet(folder).groupBy("dt").agg(
        F.count_distinct("_metadata.file_name"), F.count_distinct("mark")).collect()}
    assert found["2025-01-01"][0] >= 3 and found["2025-01-01"][1] == 999_995
    assert found["2025-01-02"] == (1, 5)
