"""Data-quality checks: business rules, file readability, manifest reconciliation, completeness.

Every check result has the same shape (``schemas.QUALITY_RESULT``):
``check_name, feed, partition, status, expected, actual, details``.
Business-rule values are computed as one-row aggregates and turned into
result rows without collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillgrid.functions import measures
from chillgrid.sources import schemas

RESULT_COLUMNS = tuple(f.name for f in schemas.QUALITY_RESULT.fields)


def duplicate_pos_keys(raw_pos: DataFrame) -> DataFrame:
    """Till rows in excess of distinct ``txn_id|txn_line_no`` keys; a NULL key adds one per row."""
    key = measures.pipe_key("txn_id", "txn_line_no")
    return raw_pos.agg((F.count(F.lit(1)) - F.countDistinct(key)).alias("duplicate_rows"))


def unresolved_uom_lines(lines: DataFrame) -> DataFrame:
    """Valid case lines whose SKU has no pack size; 0 on empty input."""
    return lines.agg(F.coalesce(F.sum("unresolved_uom"), F.lit(0)).cast("bigint").alias("unresolved_lines"))


def null_temperature_readings(clean_telemetry: DataFrame) -> DataFrame:
    """Clean readings without a Celsius temperature."""
    return clean_telemetry.agg(F.count_if(F.col("temperature_c").isNull()).alias("null_readings"))


def rule_result(value: DataFrame, value_col: str, check_name: str, feed: str, details: str) -> DataFrame:
    """A one-row value as a quality row: PASS at 0, WARNING otherwise, expected 0."""
    actual = F.col(value_col).cast("bigint")
    return value.select(
        F.lit(check_name).alias("check_name"),
        F.lit(feed).alias("feed"),
        F.lit("ALL").alias("partition"),
        F.when(actual == 0, F.lit("PASS")).otherwise(F.lit("WARNING")).alias("status"),
        F.lit(0).cast("bigint").alias("expected"),
        actual.alias("actual"),
        F.lit(details).alias("details"),
    )


def business_rule_checks(
    duplicates: DataFrame, unresolved: DataFrame, null_readings: DataFrame, incomplete: DataFrame
) -> DataFrame:
    """The four business-rule results as quality rows."""
    parts = [
        rule_result(duplicates, "duplicate_rows", "duplicate_pos_business_keys", "pos_transactions",
                    "Duplicate rows are removed in clean_pos"),
        rule_result(unresolved, "unresolved_lines", "unresolved_uom_lines", "pos_transactions",
                    "Case rows without reference conversion are excluded from eaches"),
        rule_result(null_readings, "null_readings", "null_temperature_readings", "reefer_telemetry",
                    "Null sensor readings are excluded from excursion calculations"),
        rule_result(incomplete, "incomplete_orders", "incomplete_wms_orders", "wms_scan_events",
                    "Incomplete event sequences are excluded from cycle time"),
    ]
    return quality_report(*parts)


def parquet_readable_check(inventory: DataFrame) -> DataFrame:
    """One FAIL row per landing file whose Parquet footer does not open."""
    bad = inventory.where(~F.col("readable"))
    return bad.select(
        F.lit("parquet_readable").alias("check_name"),
        "feed",
        "partition",
        F.lit("FAIL").alias("status"),
        F.lit(None).cast("bigint").alias("expected"),
        F.lit(None).cast("bigint").alias("actual"),
        F.concat(F.col("file_name"), F.lit(": "), F.col("error")).alias("details"),
    )


def manifest_reconciliation(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each manifest partition against the files found directly in its folder.

    PASS needs the expected file count, every file readable and the readable
    footer rows equal to the expected rows. A missing folder counts as zero
    files. Bytes are not compared; folders the manifest does not list give
    no row.
    """
    found = inventory.groupBy("feed", F.col("rel_dir").alias("partition")).agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("readable")).alias("readable_files"),
        F.sum(F.when(F.col("readable"), F.col("row_count")).otherwise(F.lit(0))).alias("readable_rows"),
    )
    joined = manifest.join(found, ["feed", "partition"], "left")
    found_n = F.coalesce(F.col("found"), F.lit(0))
    readable_n = F.coalesce(F.col("readable_files"), F.lit(0))
    actual = F.coalesce(F.col("readable_rows"), F.lit(0)).cast("bigint")
    ok = (found_n == F.col("file_count")) & (readable_n == found_n) & (actual == F.col("row_count"))
    return joined.select(
        F.lit("manifest_reconciliation").alias("check_name"),
        "feed",
        "partition",
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.col("row_count").cast("bigint").alias("expected"),
        actual.alias("actual"),
        F.format_string("files expected=%d, found=%d, readable=%d", F.col("file_count"), found_n, readable_n).alias("details"),
    )


def partition_completeness(reconciliation: DataFrame) -> DataFrame:
    """Share of manifest partitions that pass reconciliation, per feed."""
    per_feed = reconciliation.groupBy("feed").agg(
        F.count(F.lit(1)).alias("expected_partitions"),
        F.count_if(F.col("status") == "PASS").alias("passing_partitions"),
    )
    return per_feed.select(
        "feed", "expected_partitions", "passing_partitions",
        (100.0 * F.col("passing_partitions") / F.col("expected_partitions")).alias("completeness_pct"),
    )


def readable_files_per_feed(inventory: DataFrame, feeds: Sequence[str] = schemas.REQUIRED_FEEDS) -> DataFrame:
    """Readable landing files per required feed, 0 for a feed with none."""
    spark = inventory.sparkSession
    wanted = spark.createDataFrame([(f,) for f in feeds], "feed string")
    counts = inventory.groupBy("feed").agg(F.count_if(F.col("readable")).alias("readable_files"))
    return wanted.join(counts, "feed", "left").select(
        "feed", F.coalesce(F.col("readable_files"), F.lit(0)).cast("bigint").alias("readable_files")
    )


class MissingFeedError(RuntimeError):
    """A required feed has no readable file, so nothing downstream may run."""


def check_required_feeds(readable_counts: DataFrame) -> DataFrame:
    """Raise ``MissingFeedError`` naming every required feed with no readable file.

    The counts hold one row per required feed, so bringing the empty ones to
    the driver is bounded by the feed list.
    """
    empty = sorted(r["feed"] for r in readable_counts.where(F.col("readable_files") == 0).select("feed").collect())
    if empty:
        raise MissingFeedError("No readable Parquet files found for " + ", ".join(empty))
    return readable_counts


def quality_report(*parts: DataFrame) -> DataFrame:
    """Check rows appended in order, repeats kept."""
    out = None
    for p in parts:
        p = p.select(*RESULT_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out
