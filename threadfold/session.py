"""Spark session settings and the shared output folder.

Jobs that publish snapshots or keep streaming progress write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
storage every executor and the driver can reach, so a job survives the loss
of any single machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the forum jobs are planned for: adaptive execution re-plans joins
# and splits skewed shuffle partitions (hot questions and prolific users), and
# the session time zone is pinned so runs are reproducible. The web UI stays
# off unless a caller asks for it through ``conf``.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    master: str | None = None,
    app_name: str = "threadfold",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and streaming progress.

    Read from ``spark.checkpoint.dir`` (session or cluster setting), falling
    back to a directory set with ``SparkContext.setCheckpointDir``. Only a
    session running in local mode with neither set gets a fresh scratch
    folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="threadfold-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that publish snapshots or keep streaming progress"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")
