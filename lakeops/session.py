"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables (layers, snapshots, backups, stream sinks and checkpoints) write below the
folder that the cluster names in ``spark.checkpoint.dir``. Only a local session
without one, as in tests, gets a fresh scratch folder; a cluster must name its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the data are UTC instants; day and hour logic reads them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write: the session's checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="lakeops-work-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root, one per job run."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so that lost executors do not replay
    the whole upstream plan."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_with_tasks(module_name: str) -> None:
    """Send the Python code of ``module_name`` with each task (pickled by value), so executors
    need not have this package installed to run its Arrow-batched functions."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
