"""Where jobs keep tables they write: under the session's checkpoint folder.

Written tables and checkpoints go to the shared folder named by the session
setting `spark.checkpoint.dir`, never to a machine-local temporary folder, so
they survive the loss of any executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session setting `spark.checkpoint.dir`, else from the
    context's checkpoint folder; raises if neither is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for a written table derived from the input folder `source`.

    Outputs of different input folders never collide: the source path is
    hashed into the location.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return "/".join([checkpoint_root(spark), "matchcast", tag, *parts])
