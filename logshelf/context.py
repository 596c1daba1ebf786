"""Session settings and the shared work folder.

Jobs that write files take their output root as an argument. Jobs exposed as
``(spark, tables_root)`` reports derive a fresh output root below the folder
the cluster names in ``spark.checkpoint.dir``, which is shared storage on a
real cluster. Only a local-mode session with no such setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "logshelf", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, Arrow."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running archive jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logshelf-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark gives it: one without a scheme lies in the cluster's default file system."""
    jvm = spark.sparkContext._jvm
    name = jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(name).toString()


def new_work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/logshelf/{name}/{uuid.uuid4().hex}"
