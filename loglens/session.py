"""Where jobs keep their durable intermediate state.

Checkpoints, streaming progress and written tables must live in storage that
every executor can reach and that survives the loss of any machine.  The
cluster names that place in ``spark.checkpoint.dir``; this module reads it
from the session.  Only when it is unset and Spark runs in local mode (tests,
a laptop) does it create a private folder for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables written by jobs."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder (HDFS, S3, ...) before running jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="loglens-")
    spark.conf.set(_CONF_KEY, local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    shared_dir(spark)
