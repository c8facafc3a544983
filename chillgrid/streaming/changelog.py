"""Idempotent micro-batch output and the current view over it.

A ``foreachBatch`` sink writes each micro-batch's changed rows to its own
folder, ``batch_id=<n>``, replacing whatever an earlier attempt of the same
batch left there. A restarted query re-runs only uncommitted batches, and
re-running one rewrites the same folder, so no row is lost or counted twice.
The current table is the newest row per key across the batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chillgrid.operators.dedup import top1_per_key
from chillgrid.sources import fs

BATCH_COL = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders, with ``batch_id`` taken from the folder names."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())]))
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).option("basePath", root).parquet(root)


def latest_rows(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across batches; ``batch_id`` dropped."""
    rows = read_batches(spark, root, schema)
    return top1_per_key(rows, keys, [F.col(BATCH_COL).desc()]).drop(BATCH_COL)
