"""Where jobs write their outputs and cut lineage.

Outputs go under the shared folder the cluster names in `spark.checkpoint.dir`,
each run in a fresh sub-folder, so a job never overwrites or deletes data it did
not create, and every executor (and a restarted driver) can read what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster `spark.checkpoint.dir` must be set. A local-mode session without
    it (a laptop or a test) gets a fresh temporary folder, set on its context so
    that later jobs of the same application share it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsclass-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of `job`."""
    return f"{shared_dir(spark)}/newsclass-out/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in a folder of its own. Later plans read it instead of repeating the work above it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, folder: str, name: str) -> int | None:
    """The largest N of the complete tables `folder`/`name`=N; null if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def complete_batches(spark: SparkSession, folder: str) -> list[str]:
    """One complete table of each batch N, where attempts at it are the tables `folder`/batch=N/attempt=*."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = [f.getPath().getParent() for f in found]
    return sorted({a.getParent().getName(): a.toString() for a in attempts}.values())
