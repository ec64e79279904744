"""Session helpers: shared work folders and sensible defaults."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def large_lake_conf(total_cores: int) -> dict[str, str]:
    """Session settings for a cluster reading a very large lake.

    Shuffles start with about four partitions per core and adaptive execution
    coalesces them toward ``advisoryPartitionSizeInBytes`` (so partitions fit
    in executor memory whatever the data size), splits skewed join partitions
    (a hot sim), and turns joins into broadcasts only from measured sizes.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 4 * int(total_cores))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "learnlytics") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    It is the session's ``spark.checkpoint.dir``. On a cluster this must be set
    to shared storage. Only a local-mode session without the setting gets a
    fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    folder = tempfile.mkdtemp(prefix="learnlytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Spark's own limit on what one batch sends to a Python worker, and a limit that suits whole texts.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, and limit the batches they get.

    Workers then import it like an installed package, so that what its modules
    keep in memory lasts from task to task. Batches of whole texts are kept
    to ``TEXT_BATCH_BYTES``, unless the application sets its own limit.
    """
    sc = spark.sparkContext
    if not sc.getConf().contains(BATCH_BYTES_KEY):
        spark.conf.set(BATCH_BYTES_KEY, TEXT_BATCH_BYTES)
    if sc.applicationId not in _shipped:
        package = Path(__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='learnlytics-')}/{package.name}", "zip", package.parent, package.name)
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


_shipped: set[str] = set()
