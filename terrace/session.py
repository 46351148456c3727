"""Session settings and the shared working area of a job.

Jobs read and write timestamps as UTC wall time, so they pin the session
time zone. State that must outlive a task (stream checkpoints, landed
tables, saved schemas) goes under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets
a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def job_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Streams list their landing folder for each batch. Above this number of paths Spark lists them
    # by a job with a task per path, which takes far longer than the listing itself.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; when unset on a local master (tests, laptops)
    a fresh folder is created and registered. A cluster without the
    setting is refused, since a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[context.applicationId]
    master = context.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="terrace-ckpt-")
    context.setCheckpointDir(root)
    _LOCAL_ROOTS[context.applicationId] = root
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/terrace/{name}-{uuid.uuid4().hex[:12]}"
