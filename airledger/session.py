"""Session settings the library relies on.

Every job in this package computes local calendar days and formats instants, so it needs a
session whose time zone is UTC. ``utc_session`` sets that and is called by every public job.
``shared_dir`` returns the cluster-wide folder named by ``spark.checkpoint.dir``, where jobs
keep manifests and intermediate tables that must outlive a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def utc_session(spark: SparkSession) -> SparkSession:
    """Make the session compute in UTC; dates and formatted stamps depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local folder would not survive the loss
    of the executor or driver host that wrote it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir() if spark.sparkContext else None
    if not path:
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
        )
    return str(path).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
