"""Session helpers: size-checked broadcasts and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. Lookups here
# are narrow (a key and a few small columns), so this stays well under the
# memory a broadcast may take on every executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its row count.

    Runs a count on the (already filtered and projected) lookup side. Above
    ``max_rows`` the frame is returned unmarked and Spark plans a shuffle
    join instead, so a lookup that grows with the data can never be forced
    into every executor's memory.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh folder under the system
    temporary directory is made and registered, which is what tests use. On
    a cluster the setting is required: a machine-local folder would not be
    visible to executors or survive their loss.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="footfall-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def local_session(app_name: str = "footfall", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for running the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
