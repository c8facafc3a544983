"""A compacted copy of a landing zone: the same rows in as few files as their size allows.

Landing files are never touched. Every run writes the partitions that have
changed into new folders and then publishes an index that names the current
folder of each partition. Readers go through the index, so they see all old or
all new files of a partition, never a mix, and a run that stops midway has
changed nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chillgrid.session import ensure_checkpoint_dir, run_id
from chillgrid.sources import files, landing, schemas
from chillgrid.sources.publish import committed_versions, publish_table, read_published

#: A partition is split only when its landing files hold more bytes than this.
MOST_BYTES = 128 << 20
INDEX = "feed string, partition string, content string, folder string, row_count long, source_files long, skipped_files long, compacted_files long"
EVENT_FEEDS = {feed: (schemas.TABLES[table], part_col) for table, (feed, part_col) in schemas.FEED_FOLDERS.items()}


def source_partitions(inventory: DataFrame) -> DataFrame:
    """Per feed and partition: its files counted, their bytes and rows, and ``content``, which changes when a file does."""
    ok = F.col("readable")
    mark = F.xxhash64("file_name", "size_bytes", "modified", "readable")
    return inventory.where("is_parquet").groupBy("feed", F.col("rel_dir").alias("partition")).agg(
        F.concat_ws("-", F.count("*").cast("string"), F.hex(F.bit_xor(mark))).alias("content"),
        F.count_if(ok).alias("source_files"), F.count_if(~ok).alias("skipped_files"),
        F.sum(F.when(ok, F.col("size_bytes"))).alias("bytes"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"),
    )


def compact_zone(
    spark: SparkSession, zone_root: str, out_root: str, feeds: Mapping[str, tuple[T.StructType, str]] = EVENT_FEEDS, most_bytes: int = MOST_BYTES
) -> DataFrame:
    """Bring the compacted copy of ``zone_root`` below ``out_root`` up to date.

    ``feeds`` gives the schema and partition column of each feed. Only
    partitions whose landing files were added to, replaced or removed since the
    last run are written again. Returns one row per feed and partition: rows,
    readable and unreadable landing files, and files written. A partition
    without readable rows has no compacted file.
    """
    ensure_checkpoint_dir(spark)
    inventory = landing.file_inventory(spark, zone_root, sorted(feeds)).checkpoint(eager=True)
    sources, index_root, version = source_partitions(inventory), f"{out_root}/index", run_id()
    known = read_published(spark, index_root) if committed_versions(spark, index_root) else spark.createDataFrame([], INDEX)
    kept = known.join(sources.select("feed", "partition", "content"), ["feed", "partition", "content"], "left_semi")
    fresh = sources.join(kept, ["feed", "partition"], "left_anti").checkpoint(eager=True)

    written = []
    for feed, (schema, part_col) in feeds.items():
        due = fresh.where(F.col("feed") == feed)
        for size, wanted in (("small", F.col("bytes") <= most_bytes), ("large", F.col("bytes") > most_bytes)):
            todo = due.where((F.col("rows") > 0) & wanted)
            dense = todo.agg(F.max(F.col("bytes") / F.col("rows"))).first()[0]
            if dense is None:
                continue
            chosen = inventory.join(todo.select("feed", F.col("partition").alias("rel_dir")), ["feed", "rel_dir"], "left_semi")
            rows = landing.quarantine_read(spark, zone_root, feed, chosen, schema, part_col)
            # A small partition goes to one task and one file; a large one is cut where a file would grow too big.
            dealt = rows.repartition(part_col) if size == "small" else rows.hint("rebalance", part_col)
            most_rows = 0 if size == "small" else max(1, int(most_bytes / dense))
            folder = f"files/{feed}/{size}"
            publish_table(dealt, f"{out_root}/{folder}", version, part_col, most_rows)
            written.append((feed, f"{folder}/v={version}"))
    found = spark.createDataFrame([], "feed string, partition string, folder string, row_count long, compacted_files long")
    for feed, folder in written:
        made = landing.folder_inventory(spark, [(feed, f"{out_root}/{folder}")]).where("is_parquet")
        found = found.union(made.groupBy("feed", "rel_dir").agg(F.sum("row_count"), F.count("*")).select(
            "feed", F.col("rel_dir"), F.concat(F.lit(f"{folder}/"), "rel_dir"), "sum(row_count)", "count(1)"
        ))
    done = fresh.join(found, ["feed", "partition"], "left").select(
        "feed", "partition", "content", "folder", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "source_files", "skipped_files", F.coalesce("compacted_files", F.lit(0)).alias("compacted_files"),
    )
    publish_table(kept.select(*done.columns).union(done).coalesce(1), index_root, version)
    return read_published(spark, index_root).drop("content", "folder")


def read_compacted(spark: SparkSession, out_root: str, feed: str, schema: T.StructType) -> DataFrame:
    """All rows of a feed from its current compacted partitions (one path per partition)."""
    index = read_published(spark, f"{out_root}/index").where((F.col("feed") == feed) & F.col("folder").isNotNull())
    paths = [f"{out_root}/{r['folder']}" for r in index.select("folder").collect()]
    parts = {}
    for path in paths:
        parts.setdefault(path.rsplit("/", 1)[0], []).append(path)
    rows = spark.createDataFrame([], schema)
    for base, own in sorted(parts.items()):
        rows = rows.union(files.read_partitioned_feed(spark, base, schema, own).select(*schema.names))
    return rows
