"""Shared inputs of the jobs: the tables of one folder and their frozen lookups.

The lookups (class legend, lemmatiser lists, stop words) are small tables read once
per Spark application and state of the input table and then reused by every job, so a
job does not start with a string of tiny jobs. A table that was rewritten is read anew.
"""

from __future__ import annotations

from functools import cached_property
from typing import Any, Callable

from pyspark.sql import DataFrame, SparkSession

from newsclass.functions.lemma import Lemmatizer
from newsclass.operators.classes import Classes, StopWords
from newsclass.operators.vocabulary import vocabulary_width
from newsclass.sources.tables import Tables, table_path


_LOOKUPS: dict[tuple, Any] = {}


def _modified(w: "Workload", table: str) -> int:
    path = w.spark._jvm.org.apache.hadoop.fs.Path(table_path(w.tables_dir, table))
    return path.getFileSystem(w.spark._jsc.hadoopConfiguration()).getFileStatus(path).getModificationTime()


def _shared(w: "Workload", kind: str, tables: tuple[str, ...], build: Callable[[], Any]) -> Any:
    key = (w.spark.sparkContext.applicationId, w.tables_dir, kind, *(_modified(w, t) for t in tables))
    if key not in _LOOKUPS:
        _LOOKUPS[key] = build()
    return _LOOKUPS[key]


class Workload:
    """Tables of one input folder plus the small lookups built from them once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)

    def table(self, name: str) -> DataFrame:
        return getattr(self.tables, name)

    @cached_property
    def classes(self) -> Classes:
        return _shared(self, "classes", ("topics",), lambda: Classes.from_table(self.tables.topics))

    @cached_property
    def lemmatizer(self) -> Lemmatizer:
        return _shared(self, "lemmatizer", ("noun_lexicon", "noun_exceptions"),
                       lambda: Lemmatizer(self.tables.noun_lexicon, self.tables.noun_exceptions))

    @cached_property
    def feature_width(self) -> int:
        """Largest line number of the frozen vocabulary table."""
        return _shared(self, "feature_width", ("feature_terms",), lambda: vocabulary_width(self.tables.feature_terms))

    @cached_property
    def stop_words(self) -> StopWords:
        return StopWords(self.tables.stop_words)
