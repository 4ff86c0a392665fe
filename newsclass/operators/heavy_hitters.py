"""Approximate most frequent terms per class, in one pass with bounded memory.

Spark's `approx_top_k` keeps a sketch of `counters` terms for each class and task, and only sketches are
shuffled. Of N terms, it is off by at most about 3.5 N / counters. Sketches can also be kept as a table, and merged
later into the top terms of any union of their groups, with the same bound for all terms together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = 10_000


def approximate_top_terms(terms: DataFrame, k: int, counters: int = COUNTERS) -> DataFrame:
    """(label, term, n_est, rank): the k terms with the highest estimates per class, from rows of (label, term)."""
    top = (terms.groupBy("label").agg(F.expr(f"approx_top_k(term, {2 * k}, {counters})").alias("top"))  # more than k, as ties rank by term
           .select("label", F.inline("top").alias("term", "n_est")))
    return _ranked(top, k, ("label",))


def term_sketches(terms: DataFrame, by: tuple[str, ...], counters: int = COUNTERS) -> DataFrame:
    """(*by, sketch): one sketch for each group of `terms` (*by, term)."""
    return terms.groupBy(*by).agg(F.expr(f"approx_top_k_accumulate(term, {counters})").alias("sketch"))


def top_terms_of_sketches(sketches: DataFrame, k: int, by: tuple[str, ...] = ("label",), counters: int = COUNTERS) -> DataFrame:
    """(*by, term, n_est, rank): the k terms with the highest estimates in each group of `sketches` (*by, sketch), merged."""
    merged = sketches.groupBy(*by).agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"))
    return _ranked(merged.select(*by, F.expr(f"inline(approx_top_k_estimate(sketch, {counters})) as (term, n_est)")), k, by)


def _ranked(estimates: DataFrame, k: int, by: tuple[str, ...]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("n_est").desc(), F.col("term").asc())
    return estimates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
