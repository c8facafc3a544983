"""Session helpers shared by jobs: time-zone pinning and the shared work folder."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Fix the session time zone to UTC.

    Every operator is written with zone-free expressions, but timestamps are
    displayed and collected in the session zone, and text without an offset
    is read in it. Pinning keeps results identical on every cluster.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Jobs publish tables and keep streaming checkpoints below it, so every
    executor and a restarted driver see the same files. On a cluster the
    setting must be present. Only a ``local[...]`` session, whose executors
    share the driver's disk, gets a fresh temporary folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chillgrid-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the SparkContext for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over ``source`` inside the shared root.

    The same inputs always map to the same folder, so a rerun replaces the
    earlier run's tables instead of scattering new copies.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/chillgrid/{job}/{digest}"


def run_id() -> str:
    """A sortable identifier for one run of a job."""
    return f"{time.time_ns():020d}"
