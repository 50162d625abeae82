"""Session helpers: where jobs may write, and the settings they are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write durable intermediate tables to.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and the
    session runs in local mode (one machine, as in tests) is a private temporary
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    folder = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"
