"""Spark session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC time arithmetic) and for
# scale (adaptive execution re-plans shuffles and splits skewed partitions).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Stateful streaming operators (pattern state, buffered events) keep their
# state in RocksDB so that it spills to local disk and is snapshotted to the
# checkpoint folder instead of living on the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "rill", shuffle_partitions: int | None = None,
                  extra: dict | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    Without ``master`` or ``shuffle_partitions`` the submitted configuration
    holds.  On a cluster, pass the master through ``spark-submit`` and set
    ``spark.checkpoint.dir`` to a shared folder; locally it falls back to a
    fresh temporary folder (see :func:`shared_dir`).  In local mode the driver
    JVM runs every task, so ``driver_memory`` is its whole heap; it only takes
    effect when this call starts the JVM.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers.

    Pandas functions and stateful processors run in Python worker processes
    that import this package by name.  A cluster installs the package on every
    executor; a local session puts the package's folder on the workers'
    ``PYTHONPATH``, which Spark passes to every Python worker it starts.
    """
    if not _is_local(spark):
        return
    env = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parent.parent)
    current = env.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, landed tables and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder), which on a cluster names a file system every executor can reach.
    Only a local session without one gets a fresh temporary folder of its own.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs write checkpoints and outputs there")
    folder = tempfile.mkdtemp(prefix="rill-")
    spark.sparkContext.setCheckpointDir(folder)
    # The context nests its own subfolder under the given one; use what it reports.
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def default_parallelism(spark: SparkSession) -> int:
    """Partition count for explicit repartitions: the session's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
