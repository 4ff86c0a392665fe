"""Documents scored by the model of their month: equal to a model learned from the articles known then."""

import datetime as dt

from pyspark.sql import functions as F

from newsclass.plans.context import Workload
from newsclass.plans.pipeline_jobs import classify_incoming_naive_bayes, fit_corpus_naive_bayes, fit_naive_bayes_at
from newsclass.sources.tables import SCHEMAS
from newsclass.streaming import incoming
from tests.compare import rows_of_spark

COLUMNS = ["doc_id", "received_at", "model_month", "prediction", "class_name", "probability"]


def test_each_month_has_the_model_of_its_day(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.01"
    got = incoming.stream_classify_newest_model(spark, small).cache()
    assert got.columns == COLUMNS
    documents = spark.read.parquet(f"{small}/incoming_documents.parquet")
    assert got.count() == documents.select("doc_id").distinct().count()
    assert got.where("prediction is null").count() == got.where("probability is null").count()
    for month in ("2026-03-01", "2026-11-01"):
        known = str(tmp_path / month)
        for name in ("topics", "stop_words", "noun_lexicon", "noun_exceptions", "articles", "incoming_documents"):
            df = spark.read.parquet(f"{small}/{name}.parquet")
            (df.where(F.col("added_at") < F.lit(month).cast("timestamp")) if name == "articles" else df).write.parquet(f"{known}/{name}.parquet")
        own = got.where(F.col("model_month") == month)
        ids = own.select("doc_id")
        assert own.count() > 0 and rows_of_spark(own, ["doc_id", "prediction", "class_name", "probability"]) == rows_of_spark(classify_incoming_naive_bayes(spark, known).join(ids, "doc_id"), ["doc_id", "prediction", "class_name", "probability"])
    before = rows_of_spark(got, COLUMNS)
    assert rows_of_spark(incoming.stream_classify_newest_model(spark, small), COLUMNS) == before  # a restart adds nothing


def test_order_of_arrival_and_restarts_change_nothing(spark, data_root, tmp_path):
    w = Workload(spark, f"{data_root}/sf0.001")
    docs = spark.read.schema(SCHEMAS["incoming_documents"]).parquet(f"{data_root}/sf0.001/incoming_documents.parquet").where(F.month("received_at").isin(1, 5))
    early = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("received_at", F.lit(dt.datetime(2020, 1, 5)))  # before any article
    docs, results = docs.unionByName(early).cache(), []
    for n, order in enumerate(("doc_id", "text")):
        arrived, base = str(tmp_path / f"in{n}"), str(tmp_path / f"job{n}")
        for part in (0, 1):
            docs.where(F.pmod(F.hash(order), F.lit(2)) == part).write.mode("append").parquet(arrived)
            incoming.run_to_end(incoming.newest_model_stream(spark.readStream.schema(SCHEMAS["incoming_documents"]).parquet(arrived), w, base))
        results.append(rows_of_spark(spark.read.parquet(f"{base}/predictions"), COLUMNS))
    assert results[0] == results[1] and sum(results[0].values()) == docs.select("doc_id").distinct().count()
    assert [r[3:] for r in results[0] if r[0] == -1] == [(None, None, None)]


def test_models_trained_together_equal_those_trained_alone(spark, data_root, tmp_path):
    w = Workload(spark, f"{data_root}/sf0.001")
    added = F.unix_micros("added_at")
    first, last = w.tables.articles.agg(F.min(added), F.max(added)).first()
    times = [first, (first + last) // 2, last, last + 1]
    for n, (t, got) in enumerate(zip(times, fit_naive_bayes_at(w, str(tmp_path / "together"), times), strict=True)):
        assert got == fit_corpus_naive_bayes(w, str(tmp_path / f"alone{n}"), w.tables.articles.where(added < t))
