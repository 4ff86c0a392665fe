"""Typed readers for the workload's input tables.

Every table is read with a declared schema, so a file whose columns drift fails
loudly instead of being re-inferred, and the Parquet scan only materialises the
columns a plan asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "topics": T.StructType([
        T.StructField("label", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("class_dir", T.StringType()),
        T.StructField("search_term", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]),
    "noun_lexicon": T.StructType([
        T.StructField("lemma", T.StringType()),
    ]),
    "noun_exceptions": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "feature_terms": T.StructType([
        T.StructField("line_no", T.IntegerType()),
        T.StructField("term", T.StringType()),
    ]),
    "search_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "fetched_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "articles": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("class_dir", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "incoming_documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "recrawled_articles": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("class_dir", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "document_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]),
    "libsvm_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry texts that every job tokenises or parses: per-row work on
# them is CPU-heavy. Fetched pages are spread only where paragraphs are extracted.
TEXT_TABLES = ("articles", "recrawled_articles", "incoming_documents", "libsvm_lines")


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a DataFrame read in fewer splits than the cluster has cores (a small
    table in one file) round-robin over the cores; leave larger ones as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    A text table whose files give the scan fewer splits than the cluster has
    cores (a small table in one file) is spread round-robin over the cores, so
    tokenising and parsing run in parallel. Large tables scan in many splits
    and are left as they are.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread_small(df) if name in TEXT_TABLES else df


class Tables:
    """Lazy accessor for the input tables of one folder.

    `Tables(spark, path).articles` is the `articles` table as a DataFrame; nothing
    is read until a plan that uses it runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
