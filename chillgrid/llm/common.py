"""Helpers shared by the text operators: shared-folder tables, row numbers and SQL bindings."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillgrid.session import shared_root

#: A row number holds its partition above these bits and its place in the partition below them.
PLACE_BITS = 33
#: Spark setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(df: DataFrame, job: str) -> str:
    """A new folder for one run of ``job`` in the folder that all executors share."""
    return f"{shared_root(df.sparkSession)}/chillgrid/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that a lost executor repeats nothing before it.

    Nothing reads the shuffle files of the write afterwards, so they go with it
    instead of filling the disks until the driver collects garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by_key(df: DataFrame, path: str, key: str, parts: int) -> DataFrame:
    """``df`` written to ``path`` in ``parts`` buckets of ``key`` and read back, so that grouping by ``key`` moves no rows.

    Spark keeps buckets only for tables of its catalog, so the files are one until
    they are opened; the catalog forgets it then and the files stay.
    """
    spark, name = df.sparkSession, f"spark_catalog.default.chillgrid_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, key).option("compression", "zstd").saveAsTable(name, format="parquet", path=path)
    try:
        return spark.table(name).select("*")
    finally:
        spark.sql(f"DROP TABLE {name}")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` stored as columns ``row_no`` (unique) and ``doc`` (all columns, whatever their names)."""
    return written(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("doc")), path)


def densely_numbered(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``rows`` stored with a column ``index`` from 0 without gaps, and their number.

    Only the number of rows of each partition passes through the driver.
    """
    stored = written(rows.withColumn("row_no", F.monotonically_increasing_id()), path)
    run = F.shiftright("row_no", PLACE_BITS)
    sizes = sorted(tuple(r) for r in stored.groupBy(run.alias("run")).count().collect())
    starts = [0, *accumulate(n for _, n in sizes)]
    first = stored.sparkSession.createDataFrame([(k, s) for (k, _), s in zip(sizes, starts)], "run long, first long")
    place = F.col("row_no").bitwiseAND((1 << PLACE_BITS) - 1)
    numbered = stored.withColumn("run", run).join(F.broadcast(first), "run")
    return numbered.withColumn("index", F.col("first") + place).drop("run", "first", "row_no"), starts[-1]


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows whose ``row_no`` is not in ``dropped``, with their own columns."""
    return rows.join(dropped.select("row_no"), "row_no", "left_anti").select("doc.*")
