"""Jobs without a reference statement, checked by exact counterparts, round trips and
bounds on the small tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsclass.plans import crawl_jobs, model_jobs, pipeline_jobs, text_jobs, vector_jobs
from newsclass.operators.mlp import fit_mlp
from newsclass.sources.bundle import MlpBundle
from newsclass.streaming import incoming
from tests.compare import canon


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def _rows(df, cols):
    return sorted(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_approx_top_terms_within_bound(spark, small):
    exact = {(r["label"], r["term"]): r["n"] for r in text_jobs.class_term_counts(spark, small).collect()}
    totals = {}
    for (label, _), n in exact.items():
        totals[label] = totals.get(label, 0) + n
    approx = text_jobs.approx_top_terms_per_class(spark, small).collect()
    by_label = {}
    for r in approx:
        assert abs(r["n_est"] - exact[(r["label"], r["term"])]) <= 0.001 * totals[r["label"]]
        by_label.setdefault(r["label"], set()).add(r["term"])
    for label, total in totals.items():
        counts = sorted((n for (lab, _), n in exact.items() if lab == label), reverse=True)
        kth = counts[min(40, len(counts)) - 1]
        must = {t for (lab, t), n in exact.items() if lab == label and n > kth + 0.002 * total}
        assert must <= by_label.get(label, set())
        assert len(by_label.get(label, set())) <= 40


def test_mlp_jobs_are_consistent(spark, small):
    weights = model_jobs.fit_mlp_weights(spark, small).collect()
    n_labels = len({r["label"] for r in model_jobs.parse_libsvm_lines(spark, small)
                    .where("valid AND path LIKE 'classify_input/%'").collect()})
    assert len(weights) == (120 + 1) * 5 + 6 * 4 + 5 * n_labels
    assert all(math.isfinite(r["weight"]) for r in weights)
    for r in model_jobs.classify_mlp(spark, small).collect():
        assert abs(sum(r["probability"]) - 1) < 1e-9
        assert r["probability"][sorted(set(range(len(r["probability"]))),
                                       key=lambda i: (-r["probability"][i], i))[0]] == max(r["probability"])
    acc = model_jobs.evaluate_mlp(spark, small).first()
    nb = model_jobs.evaluate_naive_bayes(spark, small).first()
    assert acc["n"] == nb["n"] and 0 <= acc["n_correct"] <= acc["n"]


def test_bundle_and_streams_match_batch(spark, small):
    cols = ["doc_id", "prediction", "class_name", "probability"]
    batch = _rows(pipeline_jobs.classify_incoming_naive_bayes(spark, small), cols)
    assert _rows(pipeline_jobs.train_naive_bayes_bundle(spark, small), cols) == batch
    streamed = incoming.stream_classify_incoming(spark, small)
    assert _rows(streamed, cols) == batch
    # A second run resumes from the checkpoint: nothing is added or lost.
    assert _rows(incoming.stream_classify_incoming(spark, small), cols) == batch
    assert _rows(incoming.stream_featurize_incoming(spark, small), ["doc_id", "line"]) == \
        _rows(vector_jobs.featurize_unseen(spark, small), ["doc_id", "line"])
    preview = pipeline_jobs.preview_predictions(spark, small).collect()
    assert [r["doc_id"] for r in preview] == sorted(r[0] for r in batch)[:20]


def test_reloaded_network_scores_alike_and_beats_the_largest_class(spark, small, tmp_path):
    w = pipeline_jobs.Workload(spark, small)
    vocab = vector_jobs.built_vocabulary(w)
    vector_jobs.corpus_vectors(w, vocab).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows")).where(F.size("indices") > 0)
    model = fit_mlp(rows, vocab.width, values="counts")
    right = model.predict(rows, "indices", "counts").where("prediction = label").count()
    assert right > 1.5 * max(r["count"] for r in rows.groupBy("label").count().collect())
    MlpBundle(model, vocab, w.lemmatizer, w.classes).save(spark, str(tmp_path / "bundle"))
    before = pipeline_jobs.score_with_bundle(MlpBundle(model, vocab, w.lemmatizer, w.classes), w.tables.incoming_documents)
    after = pipeline_jobs.score_with_bundle(MlpBundle.load(spark, str(tmp_path / "bundle")), w.tables.incoming_documents)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_network_weights_reproduce_its_probabilities(spark, small):
    weights = {(r["layer"], r["from_unit"], r["to_unit"]): r["weight"] for r in model_jobs.fit_mlp_weights(spark, small).collect()}
    layers = []
    for layer in (1, 2, 3):
        shape = [max(k[i] for k in weights if k[0] == layer) for i in (1, 2)]
        layers.append(np.array([[weights[layer, i, o] for o in range(1, shape[1] + 1)] for i in range(shape[0] + 1)]))
    w = pipeline_jobs.Workload(spark, small)
    lines = {(r["path"], r["line_no"]): r for r in model_jobs.valid_lines(w, model_jobs.SCORE_PREFIX).collect()}
    scored = model_jobs.classify_mlp(spark, small).collect()
    assert scored
    for r in scored:
        line = lines[r["path"], r["line_no"]]
        x = np.zeros(len(layers[0]) - 1)
        x[np.array(line["indices"], int) - 1] = line["vals"]
        for layer in layers[:-1]:
            x = 1 / (1 + np.exp(-(layer[0] + x @ layer[1:])))
        out = np.exp(layers[-1][0] + x @ layers[-1][1:])
        assert np.allclose(out / out.sum(), r["probability"], atol=1e-6)


def test_a_stop_while_the_bundle_is_saved_does_no_harm(spark, small, tmp_path):
    w = pipeline_jobs.Workload(spark, small)
    path = str(tmp_path / "bundle")
    w.tables.feature_terms.write.parquet(f"{path}/vocabulary")  # what an earlier attempt left, made up for the test
    bundle = incoming.frozen_bundle(spark, w, path)
    assert bundle.vocabulary == vector_jobs.built_vocabulary(w)


def test_hourly_counts_match_batch(spark, small):
    pred = pipeline_jobs.classify_incoming_naive_bayes(spark, small)
    docs = spark.read.parquet(f"{small}/incoming_documents.parquet").dropDuplicates(["doc_id"])
    on_time = docs.where(F.col("received_at") <= F.col("submitted_at") + F.expr("INTERVAL 24 HOURS"))
    expected = (on_time.join(pred, "doc_id")
                .groupBy(F.date_trunc("hour", "submitted_at").alias("window_start"), F.col("prediction").alias("label"))
                .count())
    got = incoming.stream_class_counts_hourly(spark, small)
    assert _rows(got, ["window_start", "label", "n"]) == _rows(expected.withColumnRenamed("count", "n"),
                                                              ["window_start", "label", "n"])


def test_stream_extract_equals_batch_crawl(spark, small):
    cols = ["response_id", "ordinal", "url", "class_name", "split", "doc_name", "fetch_id", "text"]
    assert _rows(incoming.stream_extract_articles(spark, small), cols) == \
        _rows(crawl_jobs.crawl_topic_articles(spark, small), cols)


def test_articles_assemble_their_paragraphs(spark, small):
    paras = crawl_jobs.extract_paragraphs(spark, small).collect()
    by_page = {}
    for r in sorted(paras, key=lambda r: (r["selector_rank"], r["pos"])):
        by_page.setdefault(r["fetch_id"], []).append(r["text"] + "\n")
    arts = crawl_jobs.assemble_articles(spark, small).collect()
    for a in arts:
        assert a["text"] == "".join(by_page.get(a["fetch_id"], []))
        assert a["n_paragraphs"] == len(by_page.get(a["fetch_id"], []))
    empty = {r["fetch_id"] for r in crawl_jobs.empty_extractions(spark, small).collect()}
    assert empty == {a["fetch_id"] for a in arts if a["n_paragraphs"] == 0}


def test_upsert_is_idempotent(spark, small):
    w = pipeline_jobs.Workload(spark, small)
    crawled = crawl_jobs.topic_articles(w).join(
        w.tables.search_responses.select("response_id", "requested_at"), "response_id")
    report, corpus = crawl_jobs.upsert_corpus(w.tables.articles, crawled, w)
    cols = ["doc_id", "class_dir", "source_url", "text"]
    first = _rows(corpus, cols)
    again = _rows(crawl_jobs.upsert_corpus(corpus, crawled, w)[1], cols)
    assert again == first
    rep = report.collect()
    n_articles = w.tables.articles.count()
    assert len(first) == n_articles + sum(1 for r in rep if r["action"] == "inserted")


def test_articles_without_a_url_stay_spread_in_the_upsert(spark, small):
    w = pipeline_jobs.Workload(spark, small)
    articles = spark.range(0, 800, 1, 8).selectExpr(
        "id AS doc_id", "concat('corpus/Tech/', id, '.txt') AS path", "'Tech' AS class_dir", "if(id < 8, concat('u', id), null) AS source_url",
        "'text' AS text", "timestamp'2026-01-01' AS added_at")
    new = spark.createDataFrame([(1, 1, "u1", w.classes.names[0], "new", dt.datetime(2026, 2, 1))],
                                "response_id long, ordinal int, url string, class_name string, text string, requested_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more urls than a broadcast holds
    try:
        corpus = crawl_jobs.upsert_corpus(articles, new, w)[1].withColumn("task", F.spark_partition_id())
        tasks = corpus.where("source_url IS NULL").groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in tasks) == 792 and max(r["count"] for r in tasks) <= 100


def test_text_holdout_consistency(spark, small):
    acc = pipeline_jobs.evaluate_naive_bayes_from_text(spark, small).first()
    wrong = pipeline_jobs.mispredicted_articles(spark, small).count()
    assert wrong == acc["n"] - acc["n_correct"]
    mlp = pipeline_jobs.evaluate_mlp_from_text(spark, small).first()
    assert mlp["n"] == acc["n"] and 0 <= mlp["n_correct"] <= mlp["n"]


def test_dedupe_counts_copies(spark, small):
    rows = text_jobs.dedupe_incoming_documents(spark, small).collect()
    assert sum(r["n_copies"] for r in rows) == spark.read.parquet(f"{small}/incoming_documents.parquet").count()
    assert len({r["doc_id"] for r in rows}) == len(rows)


def test_stream_restart_mid_way(spark, small, tmp_path):
    """Arrivals split over files, re-deliveries across them; the job stops after the first
    files and restarts when the rest arrive: final rows equal the batch result, none twice."""
    from newsclass.sources.bundle import NaiveBayesBundle
    from newsclass.sources.tables import SCHEMAS

    w = pipeline_jobs.Workload(spark, small)
    model, vocab = pipeline_jobs.fit_corpus_naive_bayes(w, str(tmp_path / "train"))
    bundle = NaiveBayesBundle(model, vocab, w.lemmatizer, w.classes)
    docs = spark.read.parquet(f"{small}/incoming_documents.parquet").orderBy("received_at", "doc_id")
    rows = docs.collect()
    arrivals = tmp_path / "arrivals"
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    # Re-deliver the first document in every later file.
    thirds[1] = thirds[1] + rows[:1]
    thirds[2] = thirds[2] + rows[:1]

    def arrive(i):
        spark.createDataFrame(thirds[i], docs.schema).coalesce(1).write.parquet(str(arrivals / f"batch-{i}"))

    def run():
        stream = spark.readStream.schema(SCHEMAS["incoming_documents"]).option("recursiveFileLookup", "true") \
            .parquet(str(arrivals))
        q = incoming.classify_stream(stream, bundle, str(tmp_path / "out"), str(tmp_path / "ck"))
        q.awaitTermination()

    arrive(0)
    run()
    first = spark.read.parquet(str(tmp_path / "out")).count()
    arrive(1)
    arrive(2)
    run()
    out = spark.read.parquet(str(tmp_path / "out"))
    cols = ["doc_id", "prediction", "class_name", "probability"]
    assert 0 < first < out.count()
    assert out.count() == out.select("doc_id").distinct().count()
    assert _rows(out, cols) == _rows(pipeline_jobs.classify_incoming_naive_bayes(spark, small), cols)


def test_stream_extract_arrival_order_and_restart(spark, small, tmp_path):
    """Later requests arrive first and the job restarts between arrivals: the earliest
    valid response per page still wins and the articles equal the batch crawl."""
    from newsclass.sources.tables import SCHEMAS

    w = pipeline_jobs.Workload(spark, small)
    responses = spark.read.parquet(f"{small}/search_responses.parquet")
    rows = sorted(responses.collect(), key=lambda r: r["requested_at"], reverse=True)
    arrivals = tmp_path / "responses"
    half = len(rows) // 2
    base = str(tmp_path / "job")
    for i, part in enumerate([rows[:half], rows[half:]]):
        spark.createDataFrame(part, responses.schema).coalesce(1).write.parquet(str(arrivals / f"batch-{i}"))
        stream = spark.readStream.schema(SCHEMAS["search_responses"]).option("recursiveFileLookup", "true") \
            .parquet(str(arrivals))
        incoming.responses_stream(stream, base).awaitTermination()
    cols = ["response_id", "ordinal", "url", "class_name", "split", "doc_name", "fetch_id", "text"]
    assert _rows(incoming.stored_articles(spark, w, base), cols) == \
        _rows(crawl_jobs.crawl_topic_articles(spark, small), cols)
    stored = spark.read.parquet(f"{base}/responses")
    assert stored.count() == stored.select("response_id").distinct().count() == len(rows)
    assert 0 < stored.where("apart = 'true'").count() < len(rows)


def test_hourly_counts_restart_with_redeliveries(spark, small, tmp_path):
    """Arrivals in order of receipt over three files, with re-deliveries across them and a
    restart between files: the counts equal the batch counts, no document twice."""
    from newsclass.sources.bundle import NaiveBayesBundle
    from newsclass.sources.tables import SCHEMAS

    w = pipeline_jobs.Workload(spark, small)
    model, vocab = pipeline_jobs.fit_corpus_naive_bayes(w, str(tmp_path / "train"))
    bundle = NaiveBayesBundle(model, vocab, w.lemmatizer, w.classes)
    docs = spark.read.parquet(f"{small}/incoming_documents.parquet")
    rows = sorted(docs.collect(), key=lambda r: (r["received_at"], r["doc_id"]))
    k = len(rows) // 3
    files = [rows[:k], rows[k:2 * k] + rows[:2], rows[2 * k:] + rows[k:k + 1]]
    arrivals, base = tmp_path / "arrivals", str(tmp_path / "job")
    for i, part in enumerate(files):
        spark.createDataFrame(part, docs.schema).coalesce(1).write.parquet(str(arrivals / f"batch-{i}"))
        stream = spark.readStream.schema(SCHEMAS["incoming_documents"]).option("recursiveFileLookup", "true") \
            .parquet(str(arrivals))
        for q in incoming.class_counts_streams(stream, bundle, base):
            q.awaitTermination()
    pred = pipeline_jobs.classify_incoming_naive_bayes(spark, small)
    on_time = docs.dropDuplicates(["doc_id"]).where(
        F.col("received_at") <= F.col("submitted_at") + F.expr("INTERVAL 24 HOURS"))
    expected = (on_time.join(pred, "doc_id")
                .groupBy(F.date_trunc("hour", "submitted_at").alias("window_start"), F.col("prediction").alias("label"))
                .agg(F.count(F.lit(1)).alias("n")))
    got = incoming.hourly_counts_from_state(spark, base, bundle)
    assert _rows(got, ["window_start", "label", "n"]) == _rows(expected, ["window_start", "label", "n"])
    late = spark.read.parquet(f"{base}/late")
    assert late.count() == late.select("doc_id").distinct().count()


def test_building_the_crawl_plan_runs_no_job(spark, data_root):
    from newsclass.plans.context import Workload
    from newsclass.plans.crawl_jobs import topic_articles
    w = Workload(spark, f"{data_root}/sf0.001")
    assert w.classes.labels
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    try:
        topic_articles(w)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
