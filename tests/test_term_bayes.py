"""Naive Bayes with a table of parameters: equal to the model with constants, also with very many terms."""

import pytest
from pyspark.sql import functions as F

from newsclass.operators.naive_bayes import fit_naive_bayes
from newsclass.operators.term_bayes import fit_term_bayes


def test_a_million_terms_give_the_plain_formula(spark):
    cells = spark.range(1_000_000).selectExpr("id % 5000 as doc_id", "int(id % 2) as label", "concat('t', id) as term", "1 + id % 3 as n")
    model = fit_term_bayes(cells)
    assert model.terms.count() == 1_000_000
    r = model.predict(spark.range(5000).withColumnRenamed("id", "doc_id"), cells.drop("label")).agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("doc_id") % 2).alias("right")).first()
    assert (r["n"], r["right"]) == (5000, 5000)


def test_scores_equal_the_model_with_constants(spark):
    rows = [(1, 0, [1, 2], [3, 1]), (2, 0, [2], [1]), (3, 2, [3], [5]), (4, 2, [1, 3], [1, 1]), (5, 1, [4], [2])]
    vectors = spark.createDataFrame(rows, "doc_id long, label int, indices array<int>, vals array<int>")
    cells = vectors.select("doc_id", "label", F.inline(F.arrays_zip("indices", "vals"))).selectExpr("doc_id", "label", "string(indices) as term", "vals as n")
    unseen = spark.createDataFrame([(6, "9", 4), (6, "3", 1)], "doc_id long, term string, n int")  # '9' is not a known term
    docs = vectors.select("doc_id").union(spark.createDataFrame([(6,), (7,)], "doc_id long"))
    got = {r["doc_id"]: r for r in fit_term_bayes(cells).predict(docs, cells.drop("label").union(unseen)).collect()}
    want = fit_naive_bayes(vectors, 4).predict(vectors.drop("label").union(spark.createDataFrame([(6, [3], [1]), (7, [], [])], "doc_id long, indices array<int>, vals array<int>"))).collect()
    assert len(want) == len(got) == 7
    for r in want:
        assert got[r["doc_id"]]["prediction"] == r["prediction"]
        assert got[r["doc_id"]]["probability"] == pytest.approx(r["probability"])


def test_nothing_learned_predicts_nothing(spark, tmp_path):
    model = fit_term_bayes(spark.createDataFrame([], "doc_id long, label int, term string, n long"))
    model.save(str(tmp_path / "model"))
    loaded = type(model).load(spark, str(tmp_path / "model"))
    none = spark.createDataFrame([], "doc_id long, term string, n long")
    assert [tuple(r) for r in loaded.predict(spark.createDataFrame([(1,)], "doc_id long"), none).collect()] == [(1, None, None)]
