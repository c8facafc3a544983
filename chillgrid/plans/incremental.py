"""Incremental jobs: merge change-log extracts into current tables, keep the daily mart of every landing day.

Both go on where a stopped run ended, and both can be run again over the same
input without changing anything.

A current table is split by a hash of its key, and a merge writes only the parts
that its keys fall into; all other parts keep their files. The newest record of
a key is kept also when it is a delete, so an older record that arrives later
never wins and a deleted key never comes back.

Both the table and the mart can be read as they were after each extract or
landing day. A pass over many days computes all these states at once, from the
span of days in which each record or till line was the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chillgrid.operators import cdc, closing, pos, sales
from chillgrid.operators.dedup import drop_tombstones, top1_per_key
from chillgrid.session import run_id
from chillgrid.sources import fs, schemas
from chillgrid.sources.publish import VERSION_PREFIX, committed_versions, publish_table

#: Parts of a current table, and days whose states one pass computes together.
PARTS, DAYS_PER_PASS = 32, 92
_PART = "part"
MERGED = "version string, step int, day string, content string"


def day_contents(log: DataFrame, day: Column) -> dict[str, str]:
    """Each day of ``log`` with a mark that changes when its rows do (a row per day)."""
    mark = F.concat_ws("-", F.count("*").cast("string"), F.hex(F.bit_xor(F.xxhash64("*"))))
    return dict(log.groupBy(day).agg(mark).collect())


class CurrentTable:
    """The stored records of a change log by key, and the extracts merged into them.

    ``commits`` lists the merged extracts in the order of merging, as ``(version,
    step, day, content)``. ``state/v=<version>/part=<n>`` holds, for the keys of a part,
    the record that stood before that version and every record that took its
    place since, each with the steps between which it was the current one.
    """

    def __init__(self, spark: SparkSession, root: str, log_schema: T.StructType, key: str, parts: int = PARTS):
        self.spark, self.root, self.key, self.parts, self.columns = spark, root.rstrip("/"), key, parts, log_schema.names
        self.schema = T.StructType([*log_schema.fields, T.StructField("since", T.IntegerType()), T.StructField("until", T.IntegerType())])
        done = [f"{self.root}/merged/{VERSION_PREFIX}{v}" for v in committed_versions(spark, f"{self.root}/merged")]
        self.commits = sorted(map(tuple, spark.read.schema(MERGED).parquet(*done).collect()), key=lambda c: c[1]) if done else []

    def folders(self, after: int | None = None) -> dict[int, str]:
        """The newest folder of each part, of all versions or of those that began by step ``after``."""
        newest: dict[int, str] = {}
        for version in dict.fromkeys(v for v, step, *_ in self.commits if after is None or step <= after):
            base = f"{self.root}/state/{VERSION_PREFIX}{version}"
            newest |= {int(n.split("=")[1]): f"{base}/{n}" for n, is_dir in fs.list_dir(self.spark, base) if is_dir and n.startswith(f"{_PART}=")}
        return newest

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def rows(self, after_day: str | None = None) -> DataFrame:
        """The live rows, now or as they were after the extract of ``after_day``."""
        step = None if after_day is None else next(s for _, s, day, _ in reversed(self.commits) if day == after_day)
        records = self._read(sorted(self.folders(step).values()))
        now = F.col("until").isNull() if step is None else (F.col("since") <= step) & (F.col("until").isNull() | (F.col("until") > step))
        return drop_tombstones(records.where(now)).select(*self.columns)

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def merge(self, changes: DataFrame, days: dict[str, str], anew: bool = False) -> None:
        """Merge the extracts of ``days`` (with their contents) in that order, as one commit.

        ``changes`` has their records with a column ``day``. Only parts that
        hold one of their keys are written. With ``anew``, everything merged
        before is replaced.
        """
        first = self.commits[-1][1] + 1 if self.commits else 0
        steps = self.spark.createDataFrame([(day, first + i) for i, day in enumerate(days)], "day string, since int")
        new = changes.join(F.broadcast(steps), "day").drop("day").withColumn("until", F.lit(None).cast("int"))
        touched = set(range(self.parts)) if anew else {r[0] for r in new.select(self.part()).distinct().collect()}
        held = {} if anew else self.folders()
        old = self._read([held[p] for p in sorted(touched) if p in held]).where("until is null")
        records = cdc.with_instant(old.unionByName(new))
        best = top1_per_key(records, [self.key, "since"], cdc.change_ordering(records.drop("since", "until"), self.key))
        order = Window.partitionBy(self.key).orderBy("since")
        rank = cdc.change_rank(records.drop("since", "until"), self.key)
        earlier = F.max(rank).over(order.rowsBetween(Window.unboundedPreceding, -1))
        current = best.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (rank > F.col("earlier")))
        state = current.withColumn("until", F.lead("since").over(order)).select(*self.schema.names, self.part().alias(_PART))
        if anew:  # a part may lose all its keys
            state = state.unionByName(self.spark.range(self.parts).select(F.col("id").cast("int").alias(_PART)), allowMissingColumns=True)
        version = run_id()
        publish_table(state.hint("rebalance", _PART), f"{self.root}/state", version, _PART)
        merged = [(version, first + i, day, content) for i, (day, content) in enumerate(days.items())]
        publish_table(self.spark.createDataFrame(merged, MERGED).coalesce(1), f"{self.root}/merged", version)
        self.commits += merged


def apply_change_extracts(
    spark: SparkSession, log: DataFrame, key: str, table_root: str, parts: int = PARTS, days_per_pass: int = DAYS_PER_PASS
) -> DataFrame:
    """Merge a change log into the current table at ``table_root``, extract by extract; return the live rows.

    ``log`` holds every extract landed so far. Those already merged are skipped,
    so a stopped run resumes at the first that is not. The table after each
    extract can be read back (``CurrentTable.rows``), however many one pass
    covers. When an extract was delivered anew with other rows, all are merged
    again in one commit.
    """
    table = CurrentTable(spark, table_root, log.schema, key, parts)
    name = F.coalesce(F.col("extract_date").cast("string"), F.lit("none"))
    contents = dict(sorted(day_contents(log, name).items()))
    held = {day: content for _, _, day, content in table.commits}
    changes = log.withColumn("day", name)
    if any(contents.get(day) != content for day, content in held.items()):
        table.merge(changes, contents, anew=True)
        return table.rows()
    pending = [day for day in contents if day not in held]
    for i in range(0, len(pending), days_per_pass):
        days = {day: contents[day] for day in pending[i : i + days_per_pass]}
        table.merge(changes.where(F.col("day").isin(*days)), days)
    return table.rows()


_MARK = "__marker"
_DAY = "business_date"
_STATE = "landing_day"
_UNTIL = "replaced_on"


def _day_dir(day) -> str:
    return f"{_DAY}={day.isoformat()}" if day is not None else f"{_DAY}=__HIVE_DEFAULT_PARTITION__"


def _applied_versions(spark: SparkSession, table_root: str) -> list[str]:
    """The passes that ended, oldest first; what a stopped one wrote is not read."""
    return committed_versions(spark, f"{table_root}/applied")


def _current_day_paths(spark: SparkSession, table_root: str) -> dict[str, str]:
    """Folder of the newest version of each business-date partition of the clean table.

    Metadata only: one listing per pass, one entry per date.
    """
    newest: dict[str, str] = {}
    for version in _applied_versions(spark, table_root):
        base = f"{table_root}/clean/{VERSION_PREFIX}{version}"
        for name, is_dir in fs.list_dir(spark, base):
            if is_dir and name.startswith(f"{_DAY}="):
                newest[name] = f"{base}/{name}"
    return newest


def _read_versions(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Line versions in the given folders of the clean table, marker rows dropped."""
    full = T.StructType([*schema.fields, T.StructField(_UNTIL, T.DateType()), T.StructField(_MARK, T.BooleanType())])
    rows = spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)
    return rows.where(F.col(_MARK).isNull()).select(*schema.names, _UNTIL)


def _read_days(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Clean lines of the given partition folders: the versions that nothing replaced."""
    return _read_versions(spark, paths, schema).where(F.col(_UNTIL).isNull()).drop(_UNTIL)


def _staged_schema(spark: SparkSession):
    return pos.pos_staging(spark.createDataFrame([], schemas.POS_LINES)).schema


def clean_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """The clean till lines kept by ``incremental_sales_refresh`` so far."""
    paths = sorted(_current_day_paths(spark, table_root).values())
    return _read_days(spark, paths, _staged_schema(spark))


def _mart_schema(spark: SparkSession, uom_packs: DataFrame) -> T.StructType:
    return sales.sales_daily(sales.sales_lines(spark.createDataFrame([], _staged_schema(spark)), uom_packs.limit(0))).schema


def refresh_sales_pass(spark: SparkSession, table_root: str, new_raw: DataFrame, uom_packs: DataFrame, days: list, version: str) -> None:
    """Fold the lines landed on ``days`` into the clean table, and store the mart as it was after each of them.

    1. A narrow scan (hashed key and business date only) finds the dates that
       hold the current copy of a line that landed again. Two keys with one hash
       only add a date that is written again as it was.
    2. Those dates and the dates of the new lines are read, and each line's
       versions get the span of landing days in which they were the newest.
       All of them are stored by business date as the new clean lines.
    3. A landing day touches the dates on which a version begins or ends. Their
       mart rows are built from the stored versions in force then, which are
       summed once however many landing days touch their date. A marker row per
       touched date replaces a date that lost all its lines.

    Nothing of this is read by a later pass before ``version`` is listed as
    applied, so a pass that stops is done again from the same lines.
    """
    clean_root, schema = f"{table_root}/clean", _staged_schema(spark)
    current = _current_day_paths(spark, table_root)
    staged = pos.pos_staging(new_raw)
    sold_on, key = F.to_date("event_ts_local"), F.xxhash64(*pos.LINE_KEY).alias("key")
    index = _read_days(spark, sorted(current.values()), schema).select(key, sold_on.alias(_DAY))
    old_days = index.join(staged.select(key), "key", "left_semi").select(_DAY)
    # One row per calendar day at most, so this collect is bounded by the history's length.
    affected = {r[_DAY] for r in old_days.unionByName(staged.select(sold_on.alias(_DAY))).distinct().collect()}
    old_rows = _read_days(spark, [current[_day_dir(d)] for d in affected if _day_dir(d) in current], schema)

    found = closing.line_versions(old_rows.unionByName(staged)).withColumn(_DAY, sold_on)
    empty = spark.createDataFrame([(d, True) for d in affected], T.StructType([T.StructField(_DAY, T.DateType()), T.StructField(_MARK, T.BooleanType())]))
    publish_table(found.unionByName(empty, allowMissingColumns=True).hint("rebalance", _DAY), clean_root, version, _DAY)

    versions = _read_versions(spark, [f"{clean_root}/{VERSION_PREFIX}{version}"], schema)
    changed = F.explode(F.array("ingest_date", _UNTIL))
    spans = versions.select(sold_on.alias(_DAY), "ingest_date", _UNTIL).distinct()
    touched = spans.select(changed.alias(_STATE), _DAY).where(F.col(_STATE).isin(*days)).distinct()

    def in_force(span: Column) -> Column:
        after = F.col(_STATE) == F.lit(days[-1])  # the state after the last day is that of all lines
        begun, until = span["ingest_date"] <= F.col(_STATE), span[_UNTIL]
        return F.when(until.isNull(), after | begun).otherwise(~after & begun & (until > F.col(_STATE)))

    parts = sales.sales_daily_parts(sales.sales_lines(versions, uom_packs, keep=[_UNTIL]), ["ingest_date", _UNTIL])
    mart = sales.sales_daily_at(parts, touched, _STATE, in_force)
    marks = touched.withColumn(_MARK, F.lit(True))
    publish_table(mart.unionByName(marks, allowMissingColumns=True), f"{table_root}/mart", version)


def daily_mart(spark: SparkSession, table_root: str, uom_packs: DataFrame, after=None) -> DataFrame:
    """The stored daily mart as it is now, or as it was ``after`` a landing day."""
    root, plain = f"{table_root}/mart", _mart_schema(spark, uom_packs)
    versions = _applied_versions(spark, table_root)
    if not versions:
        return spark.createDataFrame([], plain)
    full = T.StructType([*plain.fields, T.StructField(_STATE, T.DateType()), T.StructField(_MARK, T.BooleanType()), T.StructField("v", T.StringType())])
    rows = spark.read.schema(full).option("basePath", root).parquet(*(f"{root}/{VERSION_PREFIX}{v}" for v in versions))
    if after is not None:
        rows = rows.where(F.col(_STATE) <= F.lit(after))
    newest = rows.where(_MARK).groupBy(_DAY).agg(F.max(F.struct("v", _STATE)).alias("newest")).select(_DAY, "newest.*")
    return rows.where(F.col(_MARK).isNull()).join(newest, [_DAY, "v", _STATE], "left_semi").select(*plain.names)


def incremental_sales_refresh(
    spark: SparkSession, pos_lines: DataFrame, uom_packs: DataFrame, table_root: str, days_per_pass: int = DAYS_PER_PASS
) -> DataFrame:
    """Bring the stored mart up to date, landing day by landing day; return it as it is after the last.

    ``pos_lines`` holds every line landed so far. Days already applied are
    skipped. After every landing day the mart equals ``sales_daily`` over the
    lines landed up to then, however many days one pass covers: see
    ``daily_mart``. A day that lands after later ones gets a pass of its own.
    """
    applied_root = f"{table_root}/applied"
    landed = pos_lines.select("ingest_date").where(F.col("ingest_date").isNotNull()).distinct()
    paths = [f"{applied_root}/{VERSION_PREFIX}{v}" for v in _applied_versions(spark, table_root)]
    done = {r[0] for r in spark.read.schema("ingest_date date").parquet(*paths).collect()} if paths else set()
    pending = sorted({r[0] for r in landed.collect()} - done)  # a row per calendar day
    late = [day for day in pending if done and day < max(done)]
    due = pending[len(late):]
    for days in [[day] for day in late] + [due[i : i + days_per_pass] for i in range(0, len(due), days_per_pass)]:
        version = run_id()
        refresh_sales_pass(spark, table_root, pos_lines.where(F.col("ingest_date").isin(*days)), uom_packs, days, version)
        publish_table(spark.createDataFrame([(day,) for day in days], "ingest_date date").coalesce(1), applied_root, version)
    return daily_mart(spark, table_root, uom_packs)
