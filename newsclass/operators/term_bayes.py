"""Multinomial naive Bayes for vocabularies of any size.

The model's parameters are a table with a row for each term, which is joined with the terms of the documents to score.
Spark sends the table to all tasks while it is small, and shuffles both sides when it isn't. Only a few numbers for each class are
constants. With n terms of a document known, the score of a class is

    log_prior + sum of ln(occurrences in the class + 1) over these terms - n * ln(all occurrences in the class + number of terms)

so a term that a class never had needs no parameter of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.operators.naive_bayes import with_prediction
from newsclass.sources.storage import written

CLASSES = "label int, log_prior double, log_total double"


@dataclass(frozen=True)
class TermBayesModel:
    """Classes as (label, log_prior, log_total), by label, and `terms` (`term`, `weights`), with a weight for each class."""

    classes: tuple[tuple[int, float, float], ...]
    terms: DataFrame

    def predict(self, docs: DataFrame, cells: DataFrame) -> DataFrame:
        """`docs` (`doc_id`, no id twice) with `prediction` and `probability`, from their terms `cells` (`doc_id`, `term`, `n`).

        Documents without a known term get the most frequent class. Without any class both columns are null."""
        if not self.classes:
            return docs.withColumns({"prediction": F.lit(None).cast("int"), "probability": F.lit(None).cast("array<double>")})
        sums = (cells.join(self.terms, "term").groupBy("doc_id")
                .agg(F.sum("n").alias("_n"), *(F.sum(F.col("n") * F.col("weights")[i]).alias(f"_s{i}") for i in range(len(self.classes)))))
        scores = [F.lit(prior) + F.coalesce(F.col(f"_s{i}") - F.col("_n") * total, F.lit(0.0)) for i, (_, prior, total) in enumerate(self.classes)]
        scored = docs.join(sums, "doc_id", "left").select(*(docs[c] for c in docs.columns), F.array(*scores).alias("_scores"))
        return with_prediction(scored, tuple(label for label, *_ in self.classes))

    def save(self, path: str) -> None:
        """Write the model to a new folder. The classes come last, so a folder that has them is complete."""
        self.terms.write.parquet(f"{path}/terms")
        self.terms.sparkSession.createDataFrame(list(self.classes), CLASSES).write.parquet(f"{path}/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermBayesModel:
        classes = spark.read.schema(CLASSES).parquet(f"{path}/classes").orderBy("label").collect()
        return cls(tuple(map(tuple, classes)), spark.read.schema("term string, weights array<double>").parquet(f"{path}/terms"))


def fit_term_bayes(cells: DataFrame) -> TermBayesModel:
    """Learn from the terms of labelled documents: `cells` (`doc_id`, `label`, `term`, `n`), a table that is read twice."""
    found = (cells.groupBy("doc_id", "label").agg(F.sum("n").alias("n")).groupBy("label")
             .agg(F.count("*").alias("docs"), F.sum("n").alias("total")).orderBy("label").collect())
    of_class = (F.sum(F.when(F.col("label") == r["label"], F.col("n"))) for r in found)
    weights = F.array(*(F.ln(F.coalesce(n, F.lit(0)) + 1.0) for n in of_class)).cast("array<double>")
    terms = written(cells.groupBy("term").agg(weights.alias("weights")), "term-weights")
    width, docs = terms.count(), sum(r["docs"] for r in found)
    return TermBayesModel(tuple((r["label"], math.log((r["docs"] + 1) / (docs + len(found))), math.log(r["total"] + width)) for r in found), terms)
