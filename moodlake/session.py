"""Session construction and the shared scratch folder.

Jobs that cut lineage or keep stream state write under the folder named
by ``spark.checkpoint.dir``.  On a cluster that folder is shared storage
set by the deployment; it is only invented here when the session leaves
it unset (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOT_KEY = "moodlake.local.checkpointRoot"


def build_session(master: str | None = None, app: str = "moodlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting, and no
    web UI.  ``shuffle_partitions`` should be sized so one partition fits
    comfortably in an executor core's memory at the target data size.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir``, or else the context's checkpoint folder.
    Where neither is set, a local run gets a private one; on a cluster that
    is an error, as its machines share no local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    local = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if not local:
        local = tempfile.mkdtemp(prefix="moodlake-")
        spark.conf.set(_LOCAL_ROOT_KEY, local)
        sc.setCheckpointDir(local)
    return local.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` is in, and the class of its paths."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
