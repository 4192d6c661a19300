"""Session-side helpers: the shared work folder and unique names for one run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream progress keep them there, so that
    every executor sees them and a lost executor does not lose them. When the setting
    is absent and Spark runs in local mode (tests, a laptop), a fresh folder is made
    and set as the checkpoint folder. On a cluster without the setting this fails,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder on shared storage before running "
            "jobs that write tables or checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="partnerbook-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_SETTING, folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, used for the zones of one warehouse."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever storage Spark reads it from."""
    p, fs = _filesystem(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; none if it does not exist."""
    p, fs = _filesystem(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
