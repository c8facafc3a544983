"""Day-partitioned feeds, change logs and header-CSV lookups on a file store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chillgrid.session import run_id
from chillgrid.sources.publish import VERSION_PREFIX, check_own, current_folder, publish_table


# Stands for a quoted empty field while a file is read, since an empty field is NULL.
_EMPTY_MARK = "\x00empty"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def write_partitioned_feed(df: DataFrame, root: str, part_col: str) -> str:
    """Write ``df`` as ``part_col=value`` folders of compressed Parquet; returns the folder that holds them.

    The partition column lives only in the folder names. Rows are shuffled
    with a ``rebalance`` on the partition column, so each day is written by
    few tasks, and adaptive execution splits a very large day over several
    tasks (several files) and merges small ones. Every write is a new version
    below ``root`` that replaces the earlier one in full once it is complete:
    after a stop at any point readers still find the earlier feed, and the next
    run simply writes again.
    """
    check_own(df.sparkSession, root)
    return publish_table(df.hint("rebalance", part_col), root, run_id(), part_col)


def read_partitioned_feed(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    paths: list[str] | None = None,
    partition_date_from: str | None = None,
) -> DataFrame:
    """Read a day-partitioned feed with a declared superset schema.

    ``paths`` may list folders or single files below ``root``; the partition
    column is still taken from the folder names. With
    ``partition_date_from``, that column is also exposed as the date
    ``partition_date``.
    """
    if paths is not None and not paths:
        df = spark.createDataFrame([], schema)
    else:
        root = current_folder(spark, root)
        df = spark.read.schema(schema).option("basePath", root).parquet(*(paths or [root]))
    if partition_date_from:
        df = df.withColumn("partition_date", F.col(partition_date_from).cast("date"))
    return df


def read_change_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A change log spread over ``extract_date=`` folders; unreadable files fail the job."""
    root = current_folder(spark, root)
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a lookup as one header CSV file, a new version below ``path``.

    Text holding commas, quotes or line breaks is quoted; spaces are kept and
    NULL is written as an empty field. Readers keep finding the earlier version
    until the new one is complete.
    """
    check_own(df.sparkSession, path)
    export_report_csv(df, f"{path.rstrip('/')}/{VERSION_PREFIX}{run_id()}")


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV lookup with declared column types; empty fields read as NULL, quoted empty ones as empty text."""
    options = _CSV_OPTIONS | {"emptyValue": _EMPTY_MARK, "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**options).csv(current_folder(spark, path))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, "").otherwise(F.col(c)) for c in texts})


def export_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report (quality rows, run summary) as one header CSV file in the new folder ``path``."""
    df.coalesce(1).write.options(**_CSV_OPTIONS).csv(path)
