"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session configured the way the library expects (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    A local session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder would not be seen
    by other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs on a cluster")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where a job writes: the caller's folder, or a fresh one under the shared root."""
    if output_dir:
        return output_dir
    return os.path.join(shared_root(spark), "quarry", job, uuid.uuid4().hex)
