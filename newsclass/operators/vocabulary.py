"""Vocabulary selection: per-class term counts, top-k per class, numbering.

Counting is a single `groupBy(label, term)` whose partial aggregation runs
before the shuffle, so a frequent word costs one row per map task, not one per
occurrence. The top-k window is partitioned by class and Spark inserts a
group limit below the shuffle, so each task sends at most k rows per class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP_K = 40


def class_term_counts(terms: DataFrame) -> DataFrame:
    """(label, term, n): total occurrences of each content term per class."""
    return terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))


def top_terms_per_class(counts: DataFrame, k: int = TOP_K, by: tuple[str, ...] = ("label",)) -> DataFrame:
    """(*by, rank, term, n): the k most frequent terms of each class, or of other groups.

    Rank is by count descending, ties broken by term in code-point order.
    """
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "term", "n"))


def number_vocabulary(top_terms: DataFrame) -> DataFrame:
    """(term, feature_index, n_classes): distinct terms numbered 1..V in code-point order.

    The input has at most classes × k rows, so the global numbering window runs
    over a bounded number of rows.
    """
    merged = top_terms.groupBy("term").agg(F.countDistinct("label").cast("int").alias("n_classes"))
    w = Window.orderBy("term")
    return merged.select("term", F.row_number().over(w).cast("int").alias("feature_index"), "n_classes")


def load_vocabulary(feature_terms: DataFrame) -> DataFrame:
    """(term, feature_index) from a frozen vocabulary table (line_no, term).

    Terms are trimmed; empty ones are unusable. A term on several lines keeps the
    largest line number.
    """
    term = F.regexp_replace(F.col("term"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return (feature_terms.select(term.alias("term"), "line_no")
            .where(F.col("term").isNotNull() & (F.col("term") != ""))
            .groupBy("term").agg(F.max("line_no").cast("int").alias("feature_index")))


def vocabulary_width(feature_terms: DataFrame) -> int:
    """Width V of vectors over a frozen vocabulary: its largest line number."""
    v = feature_terms.agg(F.max("line_no")).first()[0]
    return int(v or 0)


@dataclass(frozen=True)
class Vocabulary:
    """A frozen vocabulary: term → 1-based feature index, and the vector width."""

    index: dict[str, int]
    width: int

    @classmethod
    def from_frame(cls, vocab: DataFrame, width: int | None = None) -> "Vocabulary":
        index = {r["term"]: int(r["feature_index"]) for r in vocab.select("term", "feature_index").collect()}
        return cls(index, width if width is not None else max(index.values(), default=0))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(sorted(self.index.items(), key=lambda kv: kv[1]),
                                     "term string, feature_index int")
