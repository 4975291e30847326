"""Session helpers: a tuned session for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day boundaries, AQE for join choice, partition
# coalescing and skew splitting, and Arrow for the page-parsing passes.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Sizing defaults, applied only where the cluster's own configuration is silent.
SIZE_CONF = {
    # A page body is up to several KB of HTML plus a 1-6 KB hidden form value;
    # 2,000 rows per Arrow batch keeps one batch of bodies and their parsed trees
    # in a Python worker well under 100 MB, whatever the scan split size (the
    # default 128 MB splits keep a 100 TB scan near 800,000 tasks).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Shuffled rows are small typed rows; AQE coalesces toward 128 MB partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "charterbase", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    launched = spark.sparkContext.getConf()
    for k, v in SIZE_CONF.items():
        if not launched.contains(k) and k not in (extra or {}):
            spark.conf.set(k, v)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Only when the setting is unset (a local run or a test) is a fresh folder made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = tempfile.mkdtemp(prefix="charterbase-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder, for job outputs."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# Whole texts and pages travel to the Python workers, long ones next to each other where a table is sorted by size: a
# batch ends at whichever bound it meets first.
BATCH_BOUNDS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and bound an Arrow batch, where the cluster has not."""
    ship_package(spark)
    for name, value in BATCH_BOUNDS.items():
        if not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, value)


_SHIPPED: set = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    A cluster that installs the package on every node needs nothing; otherwise the
    package is zipped on the driver and handed to ``addPyFile``, which Spark
    distributes with the job like ``--py-files``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="charterbase-pyfiles-")
        archive = os.path.join(out_dir, "charterbase.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(key)
