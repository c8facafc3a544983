"""Read a folder holding one Parquet dataset per table (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chillgrid.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table read with its declared schema, so drifted files still line up."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawFeeds:
    """Every raw input of the pipeline as lazy DataFrames."""

    pos_lines: DataFrame
    reefer_readings: DataFrame
    wms_scans: DataFrame
    order_changes: DataFrame
    outlet_changes: DataFrame
    product_changes: DataFrame
    uom_packs: DataFrame
    warehouses: DataFrame
    carriers: DataFrame
    finance_weekly: DataFrame


class TableFolder:
    """The raw feeds of a table folder, each opened the first time it is used.

    Opening a Parquet dataset lists its files, so a query that reads two
    tables does not pay for listing all ten. Attributes match ``RawFeeds``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, opened: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._dir = data_dir
        self._tables: dict[str, DataFrame] = dict(opened or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._dir, name)
        return self._tables[name]


def read_raw_feeds(spark: SparkSession, data_dir: str) -> TableFolder:
    """All inputs from a table folder, opened lazily."""
    return TableFolder(spark, data_dir)
