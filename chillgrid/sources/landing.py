"""Landing zone: file inventory, manifest, quarantine and zone layout.

Layout of a landing zone root::

    raw/<feed>/<part_col>=<value>/*.parquet      event feeds, several files per day; feeds written
                                                 by this module have a version folder in between
    raw/erp_cdc/<log>/extract_date=<day>/        change logs (never audited)
    reference/<lookup>.csv                       header-CSV lookups
    _manifest/expected_partitions.csv            files, rows and bytes per feed partition

The inventory opens every Parquet footer on the executors: the driver lists
only the top level of each feed folder and hands the partition folders out
as tasks, each of which walks its folder and reads the footers of its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chillgrid.operators import quality
from chillgrid.session import ensure_checkpoint_dir
from chillgrid.sources import files, fs, schemas
from chillgrid.sources.publish import current_folder
from chillgrid.sources.tables import RawFeeds, TableFolder

INVENTORY_SCHEMA = (
    "feed string, partition string, rel_dir string, file_name string, root string, path string, "
    "is_parquet boolean, readable boolean, row_count bigint, size_bytes bigint, modified bigint, error string"
)

MANIFEST_PATH = "_manifest/expected_partitions.csv"


def feed_root(zone_root: str, feed: str) -> str:
    return f"{zone_root.rstrip('/')}/raw/{feed}"


def _arrow_uri(path: str) -> str:
    """A path as Arrow's file systems name it (Hadoop's ``s3a://`` and ``file:`` forms included)."""
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _inspect_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Executor side: walk each entry and read the footer of every Parquet file found.

    Files are opened with Arrow's file systems (local, HDFS, S3, GCS), so the
    footers are read where the task runs and only their row counts travel.
    """
    import posixpath

    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for feed, root, entry, is_dir in batch.itertuples(index=False, name=None):
            filesystem, base = pafs.FileSystem.from_uri(_arrow_uri(entry))
            if is_dir:
                infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
            else:
                infos = [filesystem.get_file_info(base)]
            _, root_path = pafs.FileSystem.from_uri(_arrow_uri(root))
            for info in infos:
                hidden = info.base_name.startswith(("_", ".")) and not info.base_name.endswith(".parquet")
                if info.type != pafs.FileType.File or hidden:
                    continue
                parent = posixpath.dirname(info.path)
                rel = posixpath.relpath(parent, root_path)
                is_parquet = info.base_name.endswith(".parquet")
                readable, rows, error = None, None, None
                if is_parquet:
                    # Errors of the store itself (network, permission) stop the job; only a bad footer marks a file as damaged.
                    with filesystem.open_input_file(info.path) as fh:
                        fh.seek(max(0, info.size - 8))
                        fh.read(8)
                        fh.seek(0)
                        try:
                            rows = pq.ParquetFile(fh).metadata.num_rows
                            readable = True
                        except (pa.ArrowException, OSError) as exc:
                            readable, error = False, type(exc).__name__
                spark_path = root.rstrip("/") + "/" + posixpath.relpath(info.path, root_path)
                out.append((feed, posixpath.basename(parent), rel, info.base_name, root, spark_path,
                            is_parquet, readable, rows, info.size, info.mtime_ns, error))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in INVENTORY_SCHEMA.split(", ")])


def folder_inventory(spark: SparkSession, roots: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per file below each ``(feed, folder)``: partition folder, footer rows, size, readability."""
    entries = []
    for feed, root in roots:
        entries += [(feed, root, f"{root}/{name}", is_dir) for name, is_dir in fs.list_dir(spark, root)]
    listing = spark.createDataFrame(entries, "feed string, root string, entry string, is_dir boolean")
    slices = max(1, min(len(entries), spark.sparkContext.defaultParallelism * 4))
    return listing.repartition(slices).mapInPandas(_inspect_entries, INVENTORY_SCHEMA)


def file_inventory(spark: SparkSession, zone_root: str, feeds: Sequence[str]) -> DataFrame:
    """The files of each feed folder of a landing zone.

    ``readable`` and ``row_count`` are set for ``.parquet`` files only; other
    files are listed with ``is_parquet`` false so a quarantined read can tell
    whether a folder holds anything else.
    """
    roots = []
    for feed in feeds:
        try:
            roots.append((feed, current_folder(spark, feed_root(zone_root, feed))))
        except FileNotFoundError:  # a first write that has not finished is no feed yet
            continue
    return folder_inventory(spark, roots)


def parquet_files(inventory: DataFrame) -> DataFrame:
    """The ``.parquet`` files of an inventory with the public inventory columns."""
    return inventory.where("is_parquet").select(
        "feed", "partition", "file_name", "readable", "row_count", "size_bytes"
    )


def build_manifest(inventory: DataFrame) -> DataFrame:
    """Files, footer rows and bytes per feed and partition folder of a freshly written zone."""
    pq_files = inventory.where("is_parquet")
    return pq_files.groupBy("feed", F.col("rel_dir").alias("partition")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )


def write_manifest(manifest: DataFrame, zone_root: str) -> None:
    """The manifest as a header CSV under ``_manifest``."""
    files.write_lookup_csv(manifest.orderBy("feed", "partition"), f"{zone_root.rstrip('/')}/{MANIFEST_PATH}")


def read_manifest(spark: SparkSession, zone_root: str) -> DataFrame:
    """The expected-partitions manifest; a missing manifest raises ``FileNotFoundError``."""
    path = f"{zone_root.rstrip('/')}/{MANIFEST_PATH}"
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"Missing manifest: {path}")
    return files.read_lookup_csv(spark, path, schemas.MANIFEST)


def manifest_feeds(manifest: DataFrame) -> DataFrame:
    """The distinct feeds named in the manifest, compared exactly."""
    return manifest.select("feed").distinct()


def feed_row_totals(manifest: DataFrame) -> DataFrame:
    """Rows per feed plus a grand-total row whose feed is NULL."""
    return manifest.rollup("feed").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def readable_paths(inventory: DataFrame, root: str) -> list[str]:
    """Paths for a quarantined read of one feed.

    A day folder is passed whole when every file below it is readable Parquet;
    otherwise, and for files directly under ``root``, the readable files are
    listed. The list is bounded by day folders plus damaged folders' files.
    """
    top = F.when(F.col("rel_dir") != ".", F.split("rel_dir", "/")[0])
    good = F.col("is_parquet") & F.col("readable")
    files = inventory.withColumn("top", top).withColumn("good", good)
    whole = files.where("top is not null").groupBy("top").agg(F.min("good").alias("whole"))
    clean = [r["top"] for r in whole.where("whole").select("top").collect()]
    single = files.join(whole.where("whole"), "top", "left_anti").where("good")
    return [f"{root}/{d}" for d in sorted(clean)] + sorted(r["path"] for r in single.select("path").collect())


def skipped_by_spark(path: Column) -> Column:
    """Files whose name Spark's readers take for a hidden one."""
    name = F.element_at(F.split(path, "/"), -1)
    return name.startswith(".") | (name.startswith("_") & ~name.contains("="))


def read_by_path(paths: DataFrame, schema: T.StructType, part_col: str) -> DataFrame:
    """Rows of the Parquet files listed in ``paths`` (path, partition), whatever their names.

    Tasks open the files themselves, one row group at a time; a column that a
    file lacks is null. The partition column comes from the folder name.
    """
    fields = [f for f in schema.fields if f.name != part_col]
    arrow = paths.sparkSession.createDataFrame([], T.StructType(fields)).toArrow().schema

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for listed in batches:
            for path, partition in zip(listed["path"].to_pylist(), listed["partition"].to_pylist(), strict=True):
                filesystem, name = pafs.FileSystem.from_uri(_arrow_uri(path))
                with filesystem.open_input_file(name) as fh:
                    for rows in pq.ParquetFile(fh).iter_batches():
                        known = rows.schema.names
                        columns = [rows[f.name].cast(f.type) if f.name in known else pa.nulls(len(rows), f.type) for f in arrow]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array([partition] * len(rows), pa.string())], [*arrow.names, part_col])

    out = T.StructType([*fields, T.StructField(part_col, T.StringType())])
    value = F.url_decode(F.regexp_extract(part_col, "=(.*)$", 1))
    value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value).cast(schema[part_col].dataType)
    return paths.select("path", "partition").mapInArrow(load, out).withColumn(part_col, value).select(*schema.names)


def quarantine_read(
    spark: SparkSession, zone_root: str, feed: str, inventory: DataFrame, schema: T.StructType, part_col: str
) -> DataFrame:
    """Every row of every readable file of ``feed``, with the partition column from the folder.

    Unreadable files are left where they are and never opened by the scan;
    their readable siblings are loaded, also those whose names Spark would skip.
    """
    own = inventory.where(F.col("feed") == feed)
    top = own.select("root").first()
    root = top["root"] if top else feed_root(zone_root, feed)
    hidden = own.where(F.col("is_parquet") & F.col("readable") & skipped_by_spark(F.col("path")))
    seen = own.where(~(F.col("is_parquet") & F.col("readable") & skipped_by_spark(F.col("path"))))
    rows = files.read_partitioned_feed(spark, root, schema, readable_paths(seen, root)).select(*schema.names)
    return rows if hidden.isEmpty() else rows.unionByName(read_by_path(hidden, schema, part_col))


@dataclass
class Audit:
    """The outcome of auditing a landing zone."""

    manifest: DataFrame
    inventory: DataFrame
    readable_check: DataFrame
    reconciliation: DataFrame
    readable_counts: DataFrame

    @property
    def file_checks(self) -> DataFrame:
        return quality.quality_report(self.readable_check, self.reconciliation)


def audit_landing_zone(spark: SparkSession, zone_root: str, gate: bool = True) -> Audit:
    """Check every feed the manifest lists: footer readability and partition reconciliation.

    The manifest must exist. With ``gate``, the run stops when a required
    feed has no readable file. The inventory is materialised once with
    ``checkpoint`` so the footers are read a single time for all checks.
    """
    manifest = read_manifest(spark, zone_root)
    feeds = sorted(r["feed"] for r in manifest_feeds(manifest).collect())
    ensure_checkpoint_dir(spark)
    inventory = file_inventory(spark, zone_root, feeds).checkpoint(eager=True)
    readable_check = quality.parquet_readable_check(inventory.where("is_parquet"))
    reconciliation = quality.manifest_reconciliation(manifest, inventory.where("is_parquet"))
    counts = quality.readable_files_per_feed(inventory.where("is_parquet"))
    if gate:
        quality.check_required_feeds(counts)
    return Audit(manifest, inventory, readable_check, reconciliation, counts)


def load_audited_feeds(spark: SparkSession, zone_root: str, audit: Audit) -> dict[str, DataFrame]:
    """Quarantined reads of the three event feeds, each with ``partition_date``."""
    out = {}
    for table, (feed, part_col) in schemas.FEED_FOLDERS.items():
        df = quarantine_read(spark, zone_root, feed, audit.inventory, schemas.TABLES[table], part_col)
        out[table] = df.withColumn("partition_date", F.col(part_col).cast("date"))
    return out


def read_audited_tables(spark: SparkSession, data_dir: str) -> tuple[TableFolder, DataFrame]:
    """The tables of a folder without the unreadable files of the event tables, and one check row per such file.

    Raises ``MissingFeedError`` when an event table has no readable file.
    Spark's own readers open the files, so any store that holds the tables will
    do. Files that give rows are readable; the driver opens only the others, to
    tell damaged files from empty ones.
    """
    opened, damaged, counts = {}, [], []
    for table, (feed, _) in schemas.FEED_FOLDERS.items():
        root = f"{data_dir.rstrip('/')}/{table}.parquet"
        found = fs.data_files(spark, root)
        scan = spark.read.schema(schemas.TABLES[table]).option("ignoreCorruptFiles", "true").parquet(root)
        with_rows = {r[0].replace(":///", ":/") for r in scan.select("_metadata.file_path").distinct().collect()}
        errors = {path: fs.parquet_footer_error(spark, path) for path in found if path.replace(":///", ":/") not in with_rows}
        bad = {path: error for path, error in errors.items() if error}
        damaged += [(feed, *path.split("/")[-2:], False, error) for path, error in sorted(bad.items())]
        good = [path for path in found if path not in bad]
        counts.append((feed, len(good)))
        if bad and good:
            opened[table] = spark.read.schema(schemas.TABLES[table]).option("basePath", root).parquet(*good)
    quality.check_required_feeds(spark.createDataFrame(counts, "feed string, readable_files long"))
    inventory = spark.createDataFrame(damaged, "feed string, partition string, file_name string, readable boolean, error string")
    return TableFolder(spark, data_dir, opened), quality.parquet_readable_check(inventory)


def write_feeds(spark: SparkSession, feeds: RawFeeds, zone_root: str) -> DataFrame:
    """Write the three event feeds to day folders and record the manifest; returns the manifest.

    The manifest is built from the files actually written, footers included.
    """
    zone_root = zone_root.rstrip("/")
    for table, (feed, part_col) in schemas.FEED_FOLDERS.items():
        files.write_partitioned_feed(getattr(feeds, table), feed_root(zone_root, feed), part_col)
    feed_names = [feed for feed, _ in schemas.FEED_FOLDERS.values()]
    manifest = build_manifest(file_inventory(spark, zone_root, feed_names))
    write_manifest(manifest, zone_root)
    return read_manifest(spark, zone_root)


def write_landing_zone(spark: SparkSession, feeds: RawFeeds, zone_root: str) -> DataFrame:
    """Lay every raw table out as a landing zone; returns the manifest.

    Event feeds go to day folders, change logs to extract folders and lookups
    to header CSV.
    """
    zone_root = zone_root.rstrip("/")
    manifest = write_feeds(spark, feeds, zone_root)
    for table, folder in schemas.CHANGE_LOG_FOLDERS.items():
        files.write_partitioned_feed(getattr(feeds, table), f"{zone_root}/raw/erp_cdc/{folder}", "extract_date")
    for table, name in schemas.LOOKUP_FILES.items():
        files.write_lookup_csv(getattr(feeds, table), f"{zone_root}/reference/{name}")
    return manifest


def read_landing_zone(spark: SparkSession, zone_root: str, audit: Audit) -> RawFeeds:
    """All pipeline inputs from an audited landing zone (feeds quarantined, logs and lookups as is)."""
    zone_root = zone_root.rstrip("/")
    tables = {k: v.drop("partition_date") for k, v in load_audited_feeds(spark, zone_root, audit).items()}
    for table, folder in schemas.CHANGE_LOG_FOLDERS.items():
        tables[table] = files.read_change_log(spark, f"{zone_root}/raw/erp_cdc/{folder}", schemas.TABLES[table])
    for table, name in schemas.LOOKUP_FILES.items():
        tables[table] = files.read_lookup_csv(spark, f"{zone_root}/reference/{name}", schemas.TABLES[table])
    return RawFeeds(**tables)


# Reference SQL (DuckDB) for the rows per day folder of the till lines written by ingest day.
POS_DAY_FOLDER_ROWS_SQL = """
SELECT 'ingest_date=' || strftime(ingest_date, '%Y-%m-%d') AS partition, CAST(COUNT(*) AS BIGINT) AS row_count
FROM pos_lines GROUP BY 1
"""

# Reference SQL (DuckDB) for the feed row totals of a landing zone built from the three event tables.
FEED_ROW_TOTALS_SQL = """
WITH f AS (
  SELECT 'pos_transactions' AS feed, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_lines
  UNION ALL SELECT 'reefer_telemetry', CAST(COUNT(*) AS BIGINT) FROM reefer_readings
  UNION ALL SELECT 'wms_scan_events', CAST(COUNT(*) AS BIGINT) FROM wms_scans
)
SELECT feed, row_count FROM f
UNION ALL SELECT NULL, CAST(SUM(row_count) AS BIGINT) FROM f
"""
