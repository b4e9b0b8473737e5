"""Session helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORKSPACE_CONF = "spark.quarry.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only in local mode, where every
    task runs in this process, is a private folder created when it is unset;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            path = current
        elif sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        else:
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for the tables a job writes (quarantines, indexes, reports).

    ``spark.quarry.workspace`` names it; by default it lives beside the checkpoints.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark).rstrip("/"), "quarry-workspace")
    return "/".join([root.rstrip("/"), *parts])
