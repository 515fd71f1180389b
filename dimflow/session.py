"""Session-level settings the jobs rely on.

Jobs that publish tables or keep restart state need a folder that every
executor and the Spark driver can reach. On a cluster that is the folder the
cluster names in ``spark.checkpoint.dir``; the jobs read it from the session
and never invent one. Only a local-mode session without that setting gets a
private temporary folder, which is what tests and laptops want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and published job state."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; a cluster job needs a shared folder for its state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimflow-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/dimflow/{job}/run-{uuid.uuid4().hex}"
