"""Session settings and the shared folder for stored intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfwise", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    In local mode the driver is the only executor, so its heap is the
    executors' memory; it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Stored columns take a few bytes a row, and many times that once they are read,
# sorted and joined. So a task gets this much of the stored tables, not Spark's
# 64 or 128 MB, unless that makes more than MOST_TASKS tasks.
TASK_BYTES = 8 << 20
MOST_TASKS = 20_000


def _bytes(size: str) -> int:
    """The bytes of a setting such as 64m, 64MB or 67108864b."""
    number, unit = re.match(r"(\d+)([kmgt]?)", size.strip().lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def fit_tasks(spark: SparkSession, size: int) -> None:
    """Keeps the memory of one task the same however large the stored tables (``size`` bytes) are.

    Settings of the session that make smaller tasks already stay as they are.
    """
    share = max(TASK_BYTES, size // MOST_TASKS)
    for key, most in (
        ("spark.sql.files.maxPartitionBytes", share),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", share),
        ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 4 * share),
    ):
        if _bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, f"{most}b")
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < size // share:
        spark.conf.set("spark.sql.shuffle.partitions", str(size // share))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh scratch folder of its own; on a cluster a missing
    setting is an error, since executor-local folders do not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run's stored tables."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path
