"""Multinomial naive Bayes as one distributed aggregation and a scoring expression.

Fitting is a single pass over the training rows: every row is exploded into its
cells plus one marker cell (index 0, value 1) that counts the row, and summed by
(label, index) with partial aggregation, so the shuffle carries at most
classes × (V + 1) partial sums per task. The fitted parameters (classes × V
doubles) are the only thing collected.

Scoring inlines the parameters as constant arrays: each class score is a fold
over the row's sparse cells, entirely in JVM expressions with no shuffle and no
Python. With N rows, C classes present, V features and smoothing λ:

    log_prior[c]   = ln((rows_c + λ) / (N + C·λ))
    log_lik[c, j]  = ln((sum of feature j over c + λ) / (sum of all features over c + V·λ))
    score[c]       = log_prior[c] + Σ_j x_j · log_lik[c, j]

The prediction is the highest score, ties to the lowest label; the probability
is the softmax of the scores. Only labels present in training are scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.sql_text import sql_double, sql_ident


def _ln(x: float) -> float:
    return math.log(x) if x > 0 else float("nan")


def with_prediction(scored: DataFrame, labels: tuple[int, ...]) -> DataFrame:
    """`scored` with `prediction` and `probability` in place of `_scores`, an array with a score for each of `labels`."""
    s = F.col("_scores")
    exps = F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    total = F.aggregate(exps, F.lit(0.0), lambda a, x: a + x)
    names = F.array(*[F.lit(x) for x in labels]).cast("array<int>")
    return (scored.withColumn("prediction", F.element_at(names, F.array_position(s, F.array_max(s)).cast("int")).cast("int"))
            .withColumn("probability", F.transform(exps, lambda e: e / total)).drop("_scores"))


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: tuple[int, ...]
    log_prior: tuple[float, ...]
    log_likelihood: tuple[tuple[float, ...], ...]  # [class][feature_index - 1]
    width: int
    smoothing: float

    def scores(self, indices: str, values: str) -> Column:
        """Array of class scores for the columns named `indices` and `values`, in
        ascending label order; the parameters are constants of the expression."""
        out = []
        for prior, lik in zip(self.log_prior, self.log_likelihood):
            theta = f"array({', '.join(sql_double(x) for x in lik)})" if lik else "CAST(array() AS ARRAY<DOUBLE>)"
            dot = (f"aggregate(zip_with({sql_ident(indices)}, {sql_ident(values)}, "
                   f"(_i, _v) -> CAST(_v AS DOUBLE) * element_at({theta}, _i)), 0D, (_a, _x) -> _a + _x)")
            out.append(f"{sql_double(prior)} + {dot}")
        return F.expr(f"CAST(array({', '.join(out)}) AS ARRAY<DOUBLE>)")

    def predict(self, df: DataFrame, indices: str = "indices", values: str = "vals",
                margin_over: str | None = None) -> DataFrame:
        """Add `prediction` (label) and `probability` (array over the model's labels).

        With `margin_over`, the name of a label column, also add `margin`: by how much the prediction's
        score exceeds that label's, null for a label the model lacks."""
        scored = df.withColumn("_scores", self.scores(indices, values))
        if margin_over:
            s, labels = F.col("_scores"), F.array(*[F.lit(x) for x in self.labels]).cast("array<int>")
            own = F.try_element_at(s, F.nullif(F.array_position(labels, F.col(margin_over)), F.lit(0)).cast("int"))
            scored = scored.withColumn("margin", F.array_max(s) - own)
        return with_prediction(scored, self.labels)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """(label, feature_index, log_prior, log_likelihood) for every class and index."""
        rows = [(lab, j + 1, prior, lik[j])
                for lab, prior, lik in zip(self.labels, self.log_prior, self.log_likelihood)
                for j in range(self.width)]
        return spark.createDataFrame(
            rows, "label int, feature_index int, log_prior double, log_likelihood double")

    def to_json(self) -> dict:
        return {"labels": list(self.labels), "log_prior": list(self.log_prior),
                "log_likelihood": [list(x) for x in self.log_likelihood],
                "width": self.width, "smoothing": self.smoothing}

    @classmethod
    def from_json(cls, d: dict) -> "NaiveBayesModel":
        return cls(tuple(d["labels"]), tuple(d["log_prior"]), tuple(tuple(x) for x in d["log_likelihood"]),
                   int(d["width"]), float(d["smoothing"]))


def fit_naive_bayes(rows: DataFrame, width: int, smoothing: float = 1.0,
                    label: str = "label", indices: str = "indices", values: str = "vals") -> NaiveBayesModel:
    """Fit on rows of (label, 1-based indices, values)."""
    marker = F.array(F.struct(F.lit(0).cast("int").alias("i"), F.lit(1.0).alias("v")))
    cells = F.concat(marker, F.arrays_zip(F.col(indices).cast("array<int>").alias("i"),
                                           F.col(values).cast("array<double>").alias("v")))
    sums = (rows.select(F.col(label).alias("label"), F.explode(cells).alias("c"))
            .groupBy("label", F.col("c.i").alias("i")).agg(F.sum("c.v").alias("s")))
    by_label: dict[int, dict[int, float]] = {}
    for r in sums.collect():
        by_label.setdefault(int(r["label"]), {})[int(r["i"])] = float(r["s"])
    labels = sorted(by_label)
    n = sum(by_label[c][0] for c in labels)
    lam = smoothing
    priors, liks = [], []
    for c in labels:
        sums_c = by_label[c]
        total = sum(v for i, v in sums_c.items() if i > 0)
        priors.append(_ln((sums_c[0] + lam) / (n + len(labels) * lam)))
        denom = total + width * lam
        liks.append(tuple(_ln((sums_c.get(j, 0.0) + lam) / denom) if denom != 0 else float("nan")
                          for j in range(1, width + 1)))
    return NaiveBayesModel(tuple(labels), tuple(priors), tuple(liks), width, smoothing)
