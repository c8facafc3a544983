"""Publish tables so no reader ever sees a half-written one.

A table is a folder of versions: ``<table>/v=<run id>/``. A run writes a new
version folder; Spark's commit protocol writes ``_SUCCESS`` only after every
task's files are in place. Readers take the newest version that has the
marker, so a run that stops midway leaves the previous version current, and a
rerun simply commits a newer one. Old versions are kept for audit and
rollback; retention is left to the store's lifecycle rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chillgrid.sources import fs

VERSION_PREFIX = "v="
#: Bytes of shuffled rows that one task writes into folders. It sorts them by folder first, and they take about ten
#: times that in memory: more would spill every row on executors with little memory per core.
TASK_BYTES = 16 << 20
_TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _in_bytes(spark: SparkSession, size: str) -> int:
    """A size such as ``64m`` in bytes."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def publish_table(df: DataFrame, table_root: str, version: str, partition_by: str | None = None, most_rows: int = 0) -> str:
    """Write ``df`` as version ``version`` of the table at ``table_root``; returns its folder.

    With ``most_rows``, no file holds more rows than that. With ``partition_by``,
    adaptive execution deals the rows out in shares that a task can sort by folder
    in memory, however large the table is.
    """
    path = f"{table_root.rstrip('/')}/{VERSION_PREFIX}{version}"
    writer = df.write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", most_rows)
    if not partition_by:
        writer.parquet(path)
        return path
    conf = df.sparkSession.conf
    before = conf.get(_TASK_BYTES_CONF)
    conf.set(_TASK_BYTES_CONF, min(TASK_BYTES, _in_bytes(df.sparkSession, before)))
    try:
        writer.partitionBy(partition_by).parquet(path)
    finally:
        conf.set(_TASK_BYTES_CONF, before)
    return path


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Version ids of the table whose writes committed, oldest first."""
    root = table_root.rstrip("/")
    names = [n for n, is_dir in fs.list_dir(spark, root) if is_dir and n.startswith(VERSION_PREFIX)]
    done = [n for n in names if fs.is_spark_dataset(spark, f"{root}/{n}")]
    return sorted(n[len(VERSION_PREFIX):] for n in done)


def current_version_path(spark: SparkSession, table_root: str) -> str:
    """Folder of the newest committed version; raises when there is none."""
    versions = committed_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no committed version of {table_root}")
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}"


def current_folder(spark: SparkSession, root: str) -> str:
    """The newest committed version below ``root``, or ``root`` itself when files were landed there directly.

    Raises ``FileNotFoundError`` when the only versions are unfinished ones.
    """
    versions = committed_versions(spark, root)
    if versions:
        return f"{root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}"
    if any(n.startswith(VERSION_PREFIX) for n, _ in fs.list_dir(spark, root)):
        raise FileNotFoundError(f"no committed version of {root}")
    return root


def check_own(spark: SparkSession, root: str) -> None:
    """Refuse to publish into a folder that holds other files, so that a wrong path hides nothing."""
    others = [n for n, _ in fs.list_dir(spark, root) if not n.startswith((VERSION_PREFIX, "_", "."))]
    if others and not fs.is_spark_dataset(spark, root):
        raise FileExistsError(f"{root} holds other files, such as {others[0]}; refusing to publish there")


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed version of a published table."""
    return spark.read.parquet(current_version_path(spark, table_root))
