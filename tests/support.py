"""Helpers for tests: a local Spark session, test-data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "pos_lines", "reefer_readings", "wms_scans", "order_changes", "outlet_changes",
    "product_changes", "uom_packs", "warehouses", "carriers", "finance_weekly",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value, dtype: T.DataType):
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(dtype, T.DateType):
        return pd.Timestamp(value).date() if not isinstance(value, dt.date) or isinstance(value, dt.datetime) else value
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return float(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return str(value)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        else:
            out.append((1, v))
    return out


def canonical_rows(pdf: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_canon(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return rows


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Spark result equals ``expected`` as a multiset (or as a list when ``ordered``)."""
    schema = spark_df.schema
    assert list(expected.columns) == schema.names, f"columns {schema.names} != {list(expected.columns)}"
    got = canonical_rows(spark_df.toPandas(), schema)
    want = canonical_rows(expected, schema)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {i}: {g} != {w}"


def local_spark(tmp_root: str) -> SparkSession:
    """A local session like the ones the tests and examples use."""
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("chillgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{tmp_root}/shared")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
