"""Where jobs that write datasets keep them.

Cluster jobs write into the shared folder the session names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local
session without that setting gets a folder of its own, created once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new local folder only for local sessions without one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_folder(spark)}/tripyard/{name}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
