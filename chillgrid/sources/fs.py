"""Small file-system helpers over Hadoop's FileSystem, so any cluster store works.

Only metadata calls (exists, list, mkdirs) go through the driver; data is
always read and written by Spark tasks.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_dir)`` of the direct children of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Every file at or below ``path``, empty ones included, without those whose name or folder Spark's readers skip."""
    fs, p = _fs_and_path(spark, path)
    top, found = fs.getFileStatus(p).getPath().toString(), []
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        parts = name[len(top):].split("/")
        if not any(x.startswith(".") or (x.startswith("_") and "=" not in x) for x in parts):
            found.append(name)
    return sorted(found)


def parquet_footer_error(spark: SparkSession, path: str) -> str | None:
    """Short name of the error that the Parquet footer of ``path`` gives, or None.

    A file that cannot be opened at all (network, permission) raises instead.
    """
    fs, p = _fs_and_path(spark, path)
    fs.open(p).close()
    hadoop = spark.sparkContext._jvm.org.apache.parquet.hadoop
    try:
        source = hadoop.util.HadoopInputFile.fromPath(p, spark.sparkContext._jsc.hadoopConfiguration())
        hadoop.ParquetFileReader.open(source).close()
    except Py4JJavaError as exc:
        return exc.java_exception.getClass().getSimpleName()
    return None


def is_spark_dataset(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")

