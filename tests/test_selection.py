"""Choosing classifiers: against naive Bayes written out in plain Python over the documents' content terms."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsclass.operators import corpus as C
from newsclass.plans import model_jobs, selection_jobs, text_jobs
from newsclass.plans.context import Workload


def learn(docs, k):
    """Vocabulary and class scores of (label, terms) rows."""
    counts = defaultdict(Counter)
    for label, terms in docs:
        counts[label].update(terms)
    vocab = {t for c in counts.values() for t in sorted(c, key=lambda t: (-c[t], t))[:k or None]}
    rows = Counter(label for label, terms in docs if vocab & terms.keys())
    priors = {c: math.log((n + 1) / (sum(rows.values()) + len(rows))) for c, n in rows.items()}
    totals = {c: sum(counts[c][t] for t in vocab) + len(vocab) for c in rows}

    def predict(terms):
        scores = {c: priors[c] + sum(n * math.log((counts[c][t] + 1) / totals[c]) for t, n in sorted(terms.items()) if t in vocab) for c in sorted(rows)}
        best = max(scores.values(), default=None)
        return next((c for c, s in scores.items() if s > best - 1e-9), None)

    return vocab, predict


def term_bags(spark, w, docs):
    bags = defaultdict(Counter)
    for r in C.content_terms(C.token_occurrences(docs, w.lemmatizer), w.stop_words).groupBy("doc_id", "term").count().collect():
        bags[r["doc_id"]][r["term"]] = r["count"]
    return bags


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vocabulary_sizes_equal_plain_cross_validation(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    w = Workload(spark, tables_dir)
    docs = text_jobs.load_labelled_corpus(spark, tables_dir).where("valid")
    bags = term_bags(spark, w, docs)
    rows = [(int(hashlib.md5(r["text"].encode()).hexdigest()[:8], 16) % 5, r["label"], bags[r["doc_id"]]) for r in docs.collect()]
    right, terms = {}, {}
    for k in (10, 20, 40, 80, 160, 0):
        terms[k], right[k] = len(learn([r[1:] for r in rows], k)[0]), 0
        for fold in range(5):
            _, predict = learn([r[1:] for r in rows if r[0] != fold], k)
            right[k] += sum(predict(bag) == label for f, label, bag in rows if f == fold)
    got = {r["k"]: r for r in selection_jobs.tune_vocabulary_size(spark, tables_dir).collect()}
    assert {k: (r["n_terms"], r["n"], r["n_correct"], r["accuracy"]) for k, r in got.items()} == {k: (terms[k], len(rows), right[k], right[k] / len(rows)) for k in right}
    assert [k for k, r in got.items() if r["best"]] == [min(right, key=lambda k: (-right[k], k or math.inf))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retrained_models_equal_plain_ones(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    w = Workload(spark, tables_dir)
    side = {r["doc_id"]: r["split"] for r in text_jobs.split_corpus(spark, tables_dir).collect()}
    corpus = text_jobs.load_labelled_corpus(spark, tables_dir).where("valid")
    plain = lambda text: " ".join(text.lower().split())
    bags, docs = term_bags(spark, w, corpus), corpus.collect()
    test = [(r["label"], bags[r["doc_id"]]) for r in docs if side[r["doc_id"]] == "test"]
    old = [(r["label"], bags[r["doc_id"]]) for r in docs if side[r["doc_id"]] == "train"]
    seen = {plain(r["text"]) for r in docs if side[r["doc_id"]] == "test"} - {""}

    latest = {}
    for r in w.tables.document_reviews.withColumn("label", w.classes.label_of_folder(F.col("topic"))).where("label is not null").orderBy("reviewed_at", "review_id").collect():
        latest[r["doc_id"]] = r["label"]
    new = [(f"r{r['doc_id']}", r["label"], r["text"]) for r in C.resolved_corpus(w.tables.recrawled_articles, w.classes).collect()]
    new += [(f"i{r['doc_id']}", latest[r["doc_id"]], r["text"] or "") for r in w.tables.incoming_documents.dropDuplicates(["doc_id"]).collect() if r["doc_id"] in latest]
    new = [r for r in new if plain(r[2]) not in seen]
    new_bags = term_bags(spark, w, spark.createDataFrame(new, "doc_id string, label int, text string"))
    fresh = [(label, new_bags[i]) for i, label, _ in new]

    want = {}
    for name, rows in (("current", old), ("candidate", old + fresh)):
        vocab, predict = learn(rows, 40)
        want[name] = (len(rows), len(vocab), len(test), sum(predict(bag) == label for label, bag in test))
    got = {r["model"]: r for r in selection_jobs.retrain_classifier(spark, tables_dir).collect()}
    assert {m: (r["n_learned"], r["n_terms"], r["n"], r["n_correct"]) for m, r in got.items()} == want
    assert got["candidate"]["chosen"] == (want["candidate"][3] > want["current"][3]) != got["current"]["chosen"]


def test_compared_classifiers_agree_with_their_accuracy(spark, data_root):
    small = f"{data_root}/sf0.01"
    r, bayes = selection_jobs.compare_classifiers(spark, small).first(), model_jobs.evaluate_naive_bayes(spark, small).first()
    assert (r["n"], r["both_right"] + r["only_naive_bayes"]) == (bayes["n"], bayes["n_correct"])
    assert r["both_right"] + r["only_naive_bayes"] + r["only_mlp"] + r["both_wrong"] == r["n"]
    d = (r["only_mlp"] - r["only_naive_bayes"]) / r["n"]
    half = 1.96 * math.sqrt(r["only_mlp"] + r["only_naive_bayes"] - r["n"] * d * d) / r["n"]
    assert (r["difference"], r["low"], r["high"]) == pytest.approx((d, d - half, d + half))
