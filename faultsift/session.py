"""Where jobs keep intermediate and output folders.

Jobs that write (exports, saved runs, saved models, checkpoints) need a folder that
every executor can reach. The session names it in ``spark.checkpoint.dir``; this
module reads that setting. Only a single-machine (``local``) session without the
setting gets a scratch folder of its own; a cluster session without it fails.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Also makes it the SparkContext
    checkpoint folder, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: a scratch folder
        # of this run serves, and is recorded so later calls reuse it.
        folder = tempfile.mkdtemp(prefix="faultsift-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach "
            "(for example a distributed file system path)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared working folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared working folder and read back.

    For tables of one row per group that are joined to rows of every group: the planner
    sees their true size, so it sends them to the rows while they are small and the rows
    of a large group stay where they are.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a glob pattern, through the same file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return bool(found)
