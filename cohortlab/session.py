"""Where jobs keep what they write: report files and stream checkpoints.

Outputs go under the cluster's shared folder, the one Spark is told about in
``spark.checkpoint.dir`` (read from the session). Only a local session
without that setting gets a fresh private folder, so tests and one-machine
runs work out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set to a new local folder only in local mode)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-"))
    return sc.getCheckpointDir().rstrip("/")


def run_stamp(now: datetime | None = None) -> str:
    """``yyyyMMdd_HHmmss`` stamp used in report names."""
    return (now or datetime.now()).strftime("%Y%m%d_%H%M%S")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cohortlab/{job}/{run_stamp()}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    The rows are written to the shared checkpoint folder, so later stages
    that use them several times read them back instead of recomputing the
    whole plan, and a lost executor does not force a recomputation either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def observed_rows(observation: Observation, df: DataFrame) -> int:
    """Rows of ``df``, counted under the name ``rows`` by ``observation`` while it was computed.

    Spark drops the observation from a plan that it knows to be empty; then the
    rows are counted by themselves.
    """
    try:
        return observation.get["rows"]
    except Py4JJavaError:
        return df.count()
