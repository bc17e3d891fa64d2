"""Where jobs write their tables when the caller names no folder.

Jobs that run from a data folder alone (the path-level entry points) write
under the session's ``spark.checkpoint.dir``, the shared folder a cluster
names for durable intermediate data, one fresh subfolder per run.  Only a
local-mode session without that setting gets a temporary folder, as in tests
on one machine; on a cluster the setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; jobs write their tables under it")
    import tempfile

    local = tempfile.mkdtemp(prefix="casetally-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the work folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"
