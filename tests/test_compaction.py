"""Compacted copies of a landing zone: same rows, changed partitions only, index switched at the end."""

import os

import pytest
from pyspark.sql import functions as F

from chillgrid.sources import compaction, schemas
from tests.conftest import d

FEED = "wms_scan_events"
FEEDS = {FEED: (schemas.WMS_SCANS, "dt")}


@pytest.fixture
def zone(spark, tmp_path, data_root):
    scans = spark.read.schema(schemas.WMS_SCANS).parquet(f"{data_root}/odd/wms_scans.parquet").where(F.col("dt") < d("2025-01-09"))
    scans.repartition(5).write.partitionBy("dt").parquet(str(tmp_path / "raw" / FEED))
    return str(tmp_path), scans


def compacted_files(out):
    return {os.path.join(base, f) for base, _, names in os.walk(f"{out}/files") for f in names if f.endswith(".parquet")}


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_changed_partitions_are_redone(spark, zone, tmp_path, monkeypatch):
    root, scans = zone
    out = str(tmp_path / "compact")
    days = sorted((tmp_path / "raw" / FEED).glob("dt=*"))
    (days[0] / "part-again.parquet").write_bytes(b"damaged on purpose")
    first = {r["partition"]: r for r in compaction.compact_zone(spark, root, out, FEEDS).collect()}
    counts = {f"dt={r['dt']}": r["count"] for r in scans.groupBy("dt").count().collect()}
    assert {p: r["row_count"] for p, r in first.items()} == counts
    assert all(r["compacted_files"] == 1 < r["source_files"] for r in first.values())
    assert {p for p, r in first.items() if r["skipped_files"]} == {days[0].name}
    same(compaction.read_compacted(spark, out, FEED, schemas.WMS_SCANS), scans)

    before = compacted_files(out)
    compaction.compact_zone(spark, root, out, FEEDS)
    assert compacted_files(out) == before

    next(days[1].glob("part-*.parquet")).unlink()  # a file goes, a day goes, a file comes
    for f in days[2].glob("*"):
        f.unlink()
    (days[3] / "late.parquet").write_bytes(next(days[4].glob("part-*.parquet")).read_bytes())
    publish = compaction.publish_table
    monkeypatch.setattr(compaction, "publish_table", lambda df, table, *rest: 1 / 0 if table.endswith("index") else publish(df, table, *rest))
    with pytest.raises(ZeroDivisionError):
        compaction.compact_zone(spark, root, out, FEEDS)
    same(compaction.read_compacted(spark, out, FEED, schemas.WMS_SCANS), scans)  # a stopped run changes nothing

    monkeypatch.setattr(compaction, "publish_table", publish)
    stopped = compacted_files(out)
    again = {r["partition"] for r in compaction.compact_zone(spark, root, out, FEEDS).collect()}
    assert again == set(counts) - {days[2].name}
    assert {os.path.basename(os.path.dirname(f)) for f in compacted_files(out) - stopped} == {days[1].name, days[3].name}
    landed = spark.read.schema(schemas.WMS_SCANS).option("ignoreCorruptFiles", "true").parquet(f"{root}/raw/{FEED}")
    same(compaction.read_compacted(spark, out, FEED, schemas.WMS_SCANS), landed)


def test_large_partitions_are_split(spark, zone, tmp_path):
    root, scans = zone
    out = str(tmp_path / "compact")
    found = compaction.compact_zone(spark, root, out, FEEDS, most_bytes=20_000).collect()
    assert any(r["compacted_files"] > 1 for r in found)
    same(compaction.read_compacted(spark, out, FEED, schemas.WMS_SCANS), scans)
