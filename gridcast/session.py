"""Session helpers: the shared working folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach, and it is
    used as it is. When it is unset (a local session, as in tests) the checkpoint folder
    already given to the SparkContext is used, or else a fresh local folder is made and
    given to it; a cluster gets an error instead. ``spark.checkpoint.dir`` itself is a static setting and is never changed.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    sc.setCheckpointDir(root)
    return root


def keep(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder once, for queries that read them several
    times. Unlike a cached table it outlives lost executors and holds no memory."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "gridcast", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trying the library out; clusters bring their own session."""
    os.environ.setdefault("PYSPARK_PYTHON", "python")
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())
