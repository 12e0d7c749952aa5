"""Where jobs put their own outputs, checkpoints and serving tables.

Output folders live under the cluster's shared checkpoint folder, read from
the session setting ``spark.checkpoint.dir``.  On a local master with no such
setting, a private folder under the system temporary directory is created and
recorded in the session, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="shopsight-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return os.path.join(shared_root(spark), "runs", job, uuid.uuid4().hex)
