"""From crawled documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. `run` writes every stage's documents as Parquet in the
cluster's shared folder, so that a failure never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.llm import decontaminate, jobs, packing, quality, secret_scan, simhash
from newsclass.llm.work import read, written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return docs.where(quality.scores(jobs.quality_model(spark, tables_dir), F.col("text")) >= 0.5)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, `row_key`, that stays the same each time the rows are read.

    It is the row's place in its Parquet file. Rows that don't come straight from files are written first.
    """
    place = [F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_index")]
    try:
        if not docs._jdf.queryExecution().analyzed().children().isEmpty():  # steps above the files may repeat rows
            docs = written(docs, "rows")
        rows = docs.select("*", *place)
    except AnalysisException:
        rows = written(docs, "rows").select("*", *place)
    files = written(rows.select("row_file").distinct().coalesce(1).withColumn("file_no", F.monotonically_increasing_id()), "row-files")
    key = F.shiftleft("file_no", 36) + F.col("row_index")
    return rows.join(F.broadcast(files), "row_file").select(*docs.columns, key.alias("row_key"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Missing ids come last; one row of equal ids stays."""
    rows = with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = simhash.near_duplicates(rows.select(order.alias("doc_id"), "text"), distance=4, words=4)
    copies = written(groups.where("doc_id.row_key <> component_id.row_key").select("doc_id.row_key"), "copies")
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    rows = with_row_keys(docs)
    found = decontaminate.contained_items(rows.select(F.col("row_key").alias("doc_id"), "text"), read(spark, tables_dir, "benchmark"))
    contaminated = written(found.select(F.col("doc_id").alias("row_key")).distinct(), "contaminated")
    return rows.join(contaminated, "row_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each with the documents it holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.sequences(packing.pack(packing.pieces(docs, tokenizer)))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
