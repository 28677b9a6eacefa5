"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tidemark", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    The time zone is pinned to UTC so that dates derived from epoch seconds and
    timestamps do not depend on the machine, and AQE is on so that joins and
    aggregations can coalesce partitions and split skewed ones at run time.
    Joins on ``(ticker, date)`` may reuse a partitioning by ``ticker`` alone
    (``requireAllClusterKeysForCoPartition`` off): both sides of the panel
    joins are already partitioned by ticker for their windows, and the windows
    after the join need exactly that partitioning, which saves three full
    shuffles of the panel in the modeling table.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, so it is required.  In
    local mode, when unset, a fresh folder is made for this session and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one output."""
    return f"{checkpoint_root(spark)}/tidemark-out/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder of what jobs over the tables in ``root`` keep for later runs, under the shared folder.

    Unlike the session's own checkpoint folder it stays the same from one
    session to the next.
    """
    shared = spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_root(spark)
    tables = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared.rstrip('/')}/tidemark-kept/{tables}/{name}"
