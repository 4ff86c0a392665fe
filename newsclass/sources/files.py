"""Text-file sources and sinks: article files, vocabulary files, LIBSVM files.

Files are written in parallel (one part file per task) except the vocabulary,
which is one small file whose line number is the feature index.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.text import LINE_BREAK_PATTERN

PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
TASK_BYTES = 128 << 20
FILE_OPEN_BYTES = 128 << 10  # opening a file takes as long as reading this many bytes


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line): one row per line of every file under `path`."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session whose readers give each task many small files.

    Spark takes opening a file for as long as reading 4 MB, so a task gets at most 32 files, and a folder of a million texts needs
    tens of thousands of tasks. Only reading follows this setting: put its tables on the right of joins and unions."""
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.openCostInBytes", FILE_OPEN_BYTES)
    reader.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    return reader


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, time, length and bytes of the files of a folder and of its sub-folders, except empty ones.
    Bytes are only read where they are asked for."""
    return (small_file_session(spark).read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modified"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, text): one row per file of a folder and of its sub-folders, keyed by its path.

    Empty files have a row too. Spark's readers list them but leave them out, so they are the listed files that were not read.
    Compressed files are unpacked. Files whose names start with '_' or '.' give no row.
    """
    files = read_files(spark, path)
    uris = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles()).split()  # one by one they take minutes
    listed = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())})).select(_path_of(F.col("uri")).alias("doc_id"))
    empty = listed.join(files.select(F.col("path").alias("doc_id")), "doc_id", "left_anti").withColumn("text", F.lit(""))
    packed = F.col("path").rlike(PACKED)
    docs = empty.union(files.where(~packed).select("path", F.make_valid_utf8(F.col("content").cast("string"))))
    if any(re.search(PACKED, uri) for uri in uris):
        unpacked = small_file_session(spark).read.text(path, wholetext=True, recursiveFileLookup=True)
        doc_id = _path_of(F.col("_metadata.file_path"))
        docs = docs.union(unpacked.where(doc_id.rlike(PACKED)).select(doc_id, F.make_valid_utf8("value")))
    return docs


def _path_of(uri: Column) -> Column:
    """The path that Spark's reader of binary files gives for an encoded file name."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^:/]+):///", "$1:/")


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, in parallel part files."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_vocabulary_file(vocab: DataFrame, path: str) -> None:
    """One term per line, in feature-index order, in a single part file.

    A vocabulary has at most classes × k terms, so the single writer task is bounded.
    """
    (vocab.select("term", "feature_index").repartition(1)
     .sortWithinPartitions("feature_index").select(F.col("term").alias("value"))
     .write.mode("errorifexists").text(path))


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, term) of a vocabulary text file: the 1-based line number is the index."""
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"(\r\n|\n|\r)\z", "")
    return (whole.select(F.posexplode(F.split(body, LINE_BREAK_PATTERN, -1)).alias("p", "term"))
            .select((F.col("p") + 1).cast("int").alias("line_no"), "term"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label, features) of LIBSVM files with a fixed vector width."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
