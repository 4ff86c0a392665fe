"""A folder of text files that grows and changes, followed from run to run.

A log remembers what was read. Each run lists the folder, compares it with the log by path, time and length, reads the files that are new or
changed, and adds them to the log with the names of those that are gone. So a run costs a listing and the files that changed,
and the log says what the folder held at any run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.sources.files import read_files
from newsclass.sources.storage import complete_batches, written

LOG = "path string, version int, change string, modified timestamp, length long, text string"


def logged(spark: SparkSession, log: str) -> DataFrame:
    """(`path`, `version`, `change`, `modified`, `length`, `text`): every change that runs found, by `version` from 0.
    `change` is `added`, `changed` or `deleted`; deleted files have only a path."""
    runs = complete_batches(spark, log)
    return spark.read.schema(LOG).parquet(*runs) if runs else spark.createDataFrame([], LOG)


def documents_at(spark: SparkSession, log: str, version: int | None = None) -> DataFrame:
    """(`doc_id`, `text`) of the files as they were at a run, by default the latest. Only paths are compared to find them."""
    rows = logged(spark, log) if version is None else logged(spark, log).where(F.col("version") <= version)
    latest = rows.groupBy("path").agg(F.max("version").alias("version"))
    return rows.join(latest, ["path", "version"]).where("change <> 'deleted'").select(F.col("path").alias("doc_id"), "text")


def follow_folder(spark: SparkSession, folder: str, log: str) -> int:
    """Add what changed in `folder` since the last run to `log`, and return the run's version.

    A run that fails leaves no complete version, so the next one finds the same changes. One run at a time may write a log.
    Files whose names start with '_' or '.' are left out. An empty file holds no document, so a file that was emptied counts as
    deleted. Bytes that aren't UTF-8 become U+FFFD."""
    version = len(complete_batches(spark, log))
    before = logged(spark, log).select("path", "version", "change", "modified", "length")
    latest = before.groupBy("path").agg(F.max_by(F.struct("change", "modified", "length"), "version").alias("was")).where("was.change <> 'deleted'")
    same = F.col("was.modified").eqNullSafe(F.col("modified")) & F.col("was.length").eqNullSafe(F.col("length"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("modified").isNull(), "deleted").when(~same, "changed")
    files = read_files(spark, folder)
    changes = written(latest.join(files.drop("content"), "path", "full").select("path", change.alias("change"), "modified").where("change is not null"), "folder-changes")

    oldest = changes.agg(F.min("modified")).first()[0]  # files older than all changed ones are not opened
    text = F.make_valid_utf8(F.col("content").cast("string"))
    read = changes.drop("modified").join(files.where(F.col("modified") >= F.lit(oldest)), "path").select("path", "change", "modified", "length", text.alias("text"))
    gone = changes.where("change = 'deleted'").select("path", "change")
    (read.unionByName(gone, allowMissingColumns=True).withColumn("version", F.lit(version)).select("path", "version", "change", "modified", "length", "text")
     .write.parquet(f"{log}/batch={version}/attempt={uuid.uuid4().hex}"))
    return version
