"""Session defaults and the shared folders a job writes to.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
stream progress and outputs go below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Names the temporary folder of a local session that has no shared folder of its own.
LOCAL_ROOT = "comarca.local.root"

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Removes the files that a query's tasks exchanged as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "comarca", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the jobs are planned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream progress.

    Reads ``spark.checkpoint.dir``; a local session without it gets a new
    temporary folder, remembered in the session under ``LOCAL_ROOT``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="comarca-")
        spark.conf.set(LOCAL_ROOT, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, below the shared root.

    The same job over the same inputs maps to the same folder, so a restarted
    stream finds its progress and a rerun replaces its own output only.
    """
    digest = hashlib.sha1("\n".join((job, *inputs)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/comarca/{job}/{digest}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind.

    Otherwise these stay until the driver collects its garbage, so that a job
    of many queries needs the disk for all of them at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
