"""Streaming jobs over landing folders: till dedup, order cycles and cold-chain trips.

Each job reads a day-partitioned landing folder with the file source, so
files are picked up as they land and the checkpoint records which were
processed. No lateness limit applies anywhere: a line or reading that lands
days late still updates the row it belongs to.

* Till lines and order cycles keep their state in Spark's state store: a
  streaming aggregation holds the best copy of each transaction line, or the
  receive/dispatch bounds of each order-warehouse pair, and emits the keys
  that changed in each micro-batch.
* Trips need a second grouping after dedup, which a single streaming
  aggregation cannot express, so each micro-batch lands its readings by raw
  reading day and recomputes the trips of the days it touched with the batch
  operators. A fast-clock reading belongs at most one day before its raw day,
  so the recompute reads only the touched days and the day after each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chillgrid.functions import timefns
from chillgrid.operators import coldchain, pos, warehouse
from chillgrid.operators.dedup import remaining
from chillgrid.sources import schemas
from chillgrid.streaming import changelog

DEFAULT_FILES_PER_TRIGGER = 200
_ONE_DAY = dt.timedelta(days=1)


def _source(spark: SparkSession, root: str, schema, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(root)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Till lines ---------------------------------------------------------------

_POS_ORDER = ["ingest_date", "source_file"]


def start_pos_clean_stream(
    spark: SparkSession,
    source_root: str,
    table_root: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the clean till-line table current as till files land.

    The state holds, per transaction line, the greatest struct of (landing
    day, file name, remaining staged columns); that is exactly the copy the
    batch dedup keeps, whatever order the files arrive in.
    """
    staged = pos.pos_staging(_source(spark, source_root, schemas.POS_LINES, files_per_trigger))
    rest = remaining(staged, list(pos.LINE_KEY) + _POS_ORDER)
    best = staged.groupBy(*pos.LINE_KEY).agg(F.max(F.struct(*_POS_ORDER, *rest)).alias("best"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*pos.LINE_KEY, "best.*").select(*pos.STAGED_COLUMNS)
        changelog.write_batch(rows, f"{table_root}/changes", batch_id)

    return _start(best, sink, checkpoint, available_now)


def pos_clean_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The clean till lines maintained by the stream so far."""
    schema = pos.pos_staging(spark.createDataFrame([], schemas.POS_LINES)).schema
    return changelog.latest_rows(spark, f"{table_root}/changes", schema, pos.LINE_KEY)


# Order cycles -------------------------------------------------------------

_BOUNDS_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("warehouse_code", T.StringType()),
    T.StructField("receive_ts", T.TimestampNTZType()),
    T.StructField("dispatch_ts", T.TimestampNTZType()),
])


def start_wms_cycle_stream(
    spark: SparkSession,
    source_root: str,
    table_root: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep order-warehouse receive/dispatch bounds current as scan files land.

    Bounds only widen (earliest receive, latest dispatch), so once a pair is
    complete it stays complete; re-sent scans change nothing.
    """
    scans = _source(spark, source_root, schemas.WMS_SCANS, files_per_trigger)
    bounds = warehouse.order_bounds(scans)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, f"{table_root}/bounds", batch_id)

    return _start(bounds, sink, checkpoint, available_now)


def wms_cycle_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Order cycles from the bounds maintained by the stream so far."""
    bounds = changelog.latest_rows(spark, f"{table_root}/bounds", _BOUNDS_SCHEMA, ["order_number", "warehouse_code"])
    return warehouse.complete_cycles(bounds)


# Cold-chain trips ---------------------------------------------------------

_RAW_DAY = "raw_day"
_LANDED_SCHEMA = T.StructType(
    schemas.REEFER_READINGS.fields
    + [T.StructField(_RAW_DAY, T.DateType()), T.StructField(changelog.BATCH_COL, T.LongType())]
)


def _raw_day(df: DataFrame) -> DataFrame:
    return df.withColumn(_RAW_DAY, F.to_date(timefns.utc_wall_clock(timefns.parse_instant("reading_ts"))))


def start_trip_stream(
    spark: SparkSession,
    source_root: str,
    table_root: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep cold-chain trips current as telemetry files land, late readings included.

    Each micro-batch (1) lands its raw readings under ``readings/raw_day=…/``
    in its own batch folder and (2) recomputes, with the batch rules, the
    trips of every trip day its readings can reach, writing them as that
    batch's version of those days.
    """
    readings = _source(spark, source_root, schemas.REEFER_READINGS, files_per_trigger)
    landed_root = f"{table_root}/readings"
    trips_root = f"{table_root}/trips"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = _raw_day(batch)
        (batch.write.mode("overwrite").option("compression", "zstd").partitionBy(_RAW_DAY)
         .parquet(changelog.batch_path(landed_root, batch_id)))
        days = [r[_RAW_DAY] for r in batch.select(_RAW_DAY).distinct().collect()]
        trip_days = sorted({d for r in days if r is not None for d in (r, r - _ONE_DAY)})
        if not trip_days:
            return
        reach = sorted(set(trip_days) | {d + _ONE_DAY for d in trip_days})
        landed = spark.read.schema(_LANDED_SCHEMA).option("basePath", landed_root).parquet(landed_root)
        upto = landed.where((F.col(changelog.BATCH_COL) <= batch_id) & F.col(_RAW_DAY).isin(reach))
        raw = upto.drop(_RAW_DAY, changelog.BATCH_COL)
        trips = coldchain.cold_chain_trips(coldchain.telemetry_clean(raw))
        trips = trips.withColumn("trip_day", F.to_date("trip_start")).where(F.col("trip_day").isin(trip_days))
        days_df = spark.createDataFrame([(d,) for d in trip_days], "trip_day date")
        # A marker row per recomputed day, so a day that lost all its trips still replaces its old version.
        marked = trips.unionByName(days_df, allowMissingColumns=True)
        (marked.write.mode("overwrite").option("compression", "zstd").partitionBy("trip_day")
         .parquet(changelog.batch_path(trips_root, batch_id)))

    return _start(readings, sink, checkpoint, available_now, mode="append")


def trip_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The trips maintained by the stream: for each trip day, its newest recomputed version.

    Marker rows (no reading count) only record that a day was recomputed and
    are dropped. The newest batch of each day is a one-row-per-day aggregate,
    broadcast back to the trip rows, so a busy day is never one task.
    """
    root = f"{table_root}/trips"
    empty = coldchain.cold_chain_trips(coldchain.telemetry_clean(spark.createDataFrame([], schemas.REEFER_READINGS)))
    schema = T.StructType(empty.schema.fields + [T.StructField("trip_day", T.DateType())])
    rows = changelog.read_batches(spark, root, schema)
    newest = rows.groupBy(F.col("trip_day").alias("__day")).agg(F.max(changelog.BATCH_COL).alias("__newest"))
    cond = F.col("trip_day").eqNullSafe(F.col("__day")) & (F.col(changelog.BATCH_COL) == F.col("__newest"))
    current = rows.join(F.broadcast(newest), cond, "inner")
    return current.where(F.col("valid_readings").isNotNull()).select(*empty.columns)
