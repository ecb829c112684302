"""Spark session settings and the shared work folder.

Jobs that write tables (streaming sinks, merged tables, lineage cuts) put
their files under the folder named by ``spark.checkpoint.dir``.  On a cluster
that setting must name shared storage; only a local-mode session without it
gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on: UTC for any date function shown to
#: users, adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Generated methods above HotSpot's 8000-byte JIT limit run interpreted;
    # past this size Spark splits the code into JIT-able functions instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "countersign",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for written tables and streaming checkpoints.

    Uses the session's checkpoint directory.  When none is set and Spark runs
    in local mode, a new temporary folder is made and registered as the
    checkpoint directory; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that write tables")
        folder = tempfile.mkdtemp(prefix="countersign-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`shared_folder`."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")
