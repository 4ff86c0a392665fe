"""Jobs that choose and explain classifiers: which model is better, how large a vocabulary should be, whether new texts
help, and which words decided a prediction."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.hashing import is_train, text_fold
from newsclass.functions.text import plain_text
from newsclass.operators import corpus as C
from newsclass.operators.mlp import fit_mlp
from newsclass.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from newsclass.operators.vocabulary import TOP_K, Vocabulary, number_vocabulary, top_terms_per_class
from newsclass.plans.context import Workload
from newsclass.plans.model_jobs import TRAIN_PREFIX, split_key, valid_lines
from newsclass.plans.pipeline_jobs import fit_corpus_naive_bayes
from newsclass.plans.text_jobs import term_counts
from newsclass.plans.vector_jobs import corpus_vectors, incoming_vectors
from newsclass.sources.bundle import NaiveBayesBundle
from newsclass.sources.storage import run_dir, written

SIZES = (10, 20, 40, 80, 160, 0)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes against the network on the same test lines: how often only one of them is right, and the 95 % interval of
    the difference in accuracy. Lines that both judge alike say nothing about which is better, so pairs are counted."""
    w = Workload(spark, tables_dir)
    rows = written(valid_lines(w, TRAIN_PREFIX).withColumn("_train", is_train(split_key())), "compared-lines")
    train, test = rows.where("_train"), rows.where("not _train")
    bayes, network = fit_naive_bayes(train, w.feature_width), fit_mlp(train, w.feature_width)
    right = F.col("prediction") == F.col("label")
    judged = bayes.predict(test).withColumn("_bayes", right).drop("prediction", "probability")
    judged = network.predict(judged).withColumn("_mlp", right)
    found = judged.selectExpr("count(*) as n", "count_if(_bayes and _mlp) as both_right", "count_if(_bayes and not _mlp) as only_naive_bayes",
                              "count_if(_mlp and not _bayes) as only_mlp", "count_if(not _bayes and not _mlp) as both_wrong")
    return (found.withColumn("difference", F.try_divide(F.col("only_mlp") - F.col("only_naive_bayes"), F.col("n")))
            .withColumn("_half", F.try_divide(1.96 * F.sqrt(F.col("only_mlp") + F.col("only_naive_bayes") - F.col("n") * F.col("difference") ** 2), F.col("n")))
            .withColumns({"low": F.col("difference") - F.col("_half"), "high": F.col("difference") + F.col("_half")}).drop("_half"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word of each incoming document spoke for its predicted topic, against the next best one.

    The model's parameters are a table with a row for each term, which joins the documents' terms."""
    w = Workload(spark, tables_dir)
    model, vocab = fit_corpus_naive_bayes(w, run_dir(spark, "explain_predictions"))
    likelihoods = list(zip(*model.log_likelihood, strict=True))
    terms = spark.createDataFrame([(i, term, list(likelihoods[i - 1])) for term, i in vocab.index.items()] if model.labels else [],
                                  "feature_index int, term string, _likelihoods array<double>")
    scores, best = F.col("_scores"), F.col("_best")
    place = lambda s: F.array_position(s, F.array_max(s)).cast("int")
    others = F.transform(scores, lambda s, i: F.when(i + 1 != best, s))
    label = lambda at: F.try_element_at(F.array(*map(F.lit, model.labels)).cast("array<int>"), F.nullif(at, F.lit(0)))
    judged = (incoming_vectors(w, vocab).withColumn("_scores", model.scores("indices", "counts")).withColumn("_best", place(scores))
              .withColumn("_rival", place(others)).where("_rival > 0"))
    cells = judged.select("doc_id", label(best).alias("prediction"), label(F.col("_rival")).alias("rival"), "_best", "_rival",
                          F.explode(F.arrays_zip("indices", "counts")).alias("_cell"))
    of = lambda at: F.element_at("_likelihoods", F.col(at))
    return (cells.join(terms, F.col("_cell.indices") == F.col("feature_index"))
            .select("doc_id", "term", "prediction", "rival", F.col("_cell.counts").alias("n"), (F.col("_cell.counts") * (of("_best") - of("_rival"))).alias("weight")))


def tune_vocabulary_size(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = SIZES, folds: int = 5) -> DataFrame:
    """Cross-validated accuracy of naive Bayes with the `sizes` top terms of each class as vocabulary; 0 stands for all terms.

    All models are learned and tested in one pass over the documents' terms. A table has, for each term and fold, its counts by class in the other
    folds and its best rank there, which says for which sizes it is in the vocabulary. So vocabularies of any size work, and the
    driver gets a few sums for each fold and size.
    """
    w = Workload(spark, tables_dir)
    labels, most = w.classes.labels, max(sizes)
    docs = C.resolved_corpus(w.tables.articles, w.classes).withColumn("fold", text_fold(F.col("text"), folds))
    cells = written(term_counts(w, docs, ("doc_id", "fold", "label")), "document-terms")

    judges = F.explode(F.concat(F.array_remove(F.array(*map(F.lit, range(folds))), F.col("fold")), F.array(F.lit(folds))))  # the last one learns from all
    counts = written(cells.groupBy("fold", "label", "term").agg(F.sum("n").alias("n")).withColumn("judge", judges)
                     .groupBy("judge", "label", "term").agg(F.sum("n").alias("n")), "judges-counts")
    ranks = top_terms_per_class(counts, most, by=("judge", "label")).groupBy("judge", "term").agg(F.min("rank").alias("rank"))
    by_class = F.array(*(F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)) for c in labels))
    terms = written(counts.groupBy("judge", "term").agg(by_class.alias("n")).join(ranks, ["judge", "term"], "left"), "judges-terms")

    def holds(rank: Column, size: int) -> Column:
        return F.coalesce(rank <= size, F.lit(False)) if size else F.lit(True)

    sums = {r["judge"]: r for r in terms.groupBy("judge").agg(
        *(F.count_if(holds(F.col("rank"), k)).alias(f"width{k}") for k in sizes),
        *(F.sum(F.when(holds(F.col("rank"), k), F.col("n")[i])).alias(f"total{k}_{i}") for k in sizes for i in range(len(labels)))).collect()}

    wide = terms.where(F.col("judge") < folds).groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("judge", F.struct("rank", F.col("n").alias("seen"))))).alias("judges"))
    own = F.col("own")
    per_doc = (cells.join(wide, "term").withColumn("own", F.try_element_at("judges", "fold")).groupBy("doc_id", "fold", "label").agg(
        *(F.sum(F.when(own.isNotNull() & holds(own["rank"], k), F.col("n"))).alias(f"n{k}") for k in sizes),
        *(F.sum(F.when(own.isNotNull() & holds(own["rank"], k), F.col("n") * F.ln(own["seen"][i] + 1.0))).alias(f"s{k}_{i}") for k in sizes for i in range(len(labels))),
        *(F.min(F.try_element_at("judges", F.lit(j))["rank"]).alias(f"best{j}") for j in range(folds))))
    per_doc = written(docs.select("doc_id", "fold", "label").join(per_doc.withColumn("known", F.lit(True)), ["doc_id", "fold", "label"], "left"), "document-sums")
    learned = {r["label"]: r for r in per_doc.groupBy("label").agg(*(F.count_if((F.col("fold") != j) & F.col("known") & holds(F.col(f"best{j}"), k)).alias(f"rows{k}_{j}") for k in sizes for j in range(folds))).collect()}

    models = []
    for k in sizes:
        for j in range(folds):
            rows = [learned[c][f"rows{k}_{j}"] if c in learned else 0 for c in labels]
            present = sum(map(bool, rows))
            models.append((k, j, [math.log((n + 1) / (sum(rows) + present)) if n else None for n in rows],
                           [math.log(sums[j][f"total{k}_{i}"] + sums[j][f"width{k}"]) if n else None for i, n in enumerate(rows)]))
    table = spark.createDataFrame(models, "k int, fold int, priors array<double>, norms array<double>")
    zero = F.lit(0.0)
    vectors = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.coalesce(f"n{k}", F.lit(0)).alias("n"), F.array(*(F.coalesce(f"s{k}_{i}", zero) for i in range(len(labels)))).alias("s")) for k in sizes)))
    scores = F.transform(F.arrays_zip("v.s", "priors", "norms"), lambda x: x["priors"] + x["s"] - F.col("v.n") * x["norms"])
    judged = per_doc.select("fold", "label", vectors.alias("v")).join(F.broadcast(table), (F.col("v.k") == table["k"]) & (per_doc["fold"] == table["fold"])).select("k", "label", scores.alias("scores"))
    prediction = F.try_element_at(F.array(*map(F.lit, labels)), F.nullif(F.array_position("scores", F.array_max("scores")), F.lit(0)).cast("int"))
    found = {r["k"]: r for r in judged.groupBy("k").agg(F.count("*").alias("n"), F.count_if(prediction == F.col("label")).alias("right")).collect()}
    right = {k: found[k]["right"] if k in found else 0 for k in sizes}
    best = min(sizes, key=lambda k: (-right[k], k or math.inf))
    rows = [(k, sums[folds][f"width{k}"] if folds in sums else 0, n := found[k]["n"] if k in found else 0, right[k], right[k] / n if n else None, k == best) for k in sizes]
    return spark.createDataFrame(rows, "k int, n_terms int, n long, n_correct long, accuracy double, best boolean")


def _learned(w: Workload, docs: DataFrame, name: str) -> tuple[NaiveBayesModel, Vocabulary]:
    """Vocabulary and naive Bayes of labelled texts (`doc_id`, `label`, `text`)."""
    vocab = Vocabulary.from_frame(number_vocabulary(top_terms_per_class(term_counts(w, docs), TOP_K)))
    return fit_naive_bayes(written(corpus_vectors(w, vocab, docs), name).where(F.size("indices") > 0), vocab.width, values="counts"), vocab


def new_texts(w: Workload) -> DataFrame:
    """(`doc_id`, `label`, `text`) of the later crawl, and of incoming documents with the topic of their latest usable review."""
    label = w.classes.label_of_folder(F.col("topic"))
    reviews = (w.tables.document_reviews.withColumn("label", label).where("label is not null")
               .groupBy("doc_id").agg(F.max(F.struct("reviewed_at", "review_id", "label"))["label"].alias("label")))
    reviewed = w.tables.incoming_documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"]).join(reviews, "doc_id")
    return C.resolved_corpus(w.tables.recrawled_articles, w.classes).select("doc_id", "label", "text").unionByName(reviewed.select("doc_id", "label", "text"))


def retrain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes with and without the texts that came since, on the same held-out articles; the better one is saved as a bundle.

    Texts that copy a held-out article, but for white space and case, are not learned from."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "retrain_classifier")
    docs = C.resolved_corpus(w.tables.articles, w.classes).select("doc_id", "label", "text").withColumn("_train", is_train(F.col("doc_id")))
    test, old = docs.where("not _train").drop("_train"), docs.where("_train").drop("_train")
    key = F.sha2(plain_text(F.col("text")), 256)
    held_out = test.where(plain_text(F.col("text")) != "").select(key.alias("_key")).distinct()
    fresh = written(new_texts(w).withColumn("_key", key).join(held_out, "_key", "left_anti").drop("_key"), "new-texts")
    rows, models = [], {}
    for name, learn in (("current", old), ("candidate", old.unionByName(fresh))):
        model, vocab = models[name] = _learned(w, learn, f"{name}-rows")
        cells = corpus_vectors(w, vocab, test)
        judged = model.predict(cells, "indices", "counts") if model.labels else cells.withColumn("prediction", F.lit(None).cast("int"))
        n, right = judged.agg(F.count("*"), F.count_if(F.col("prediction") == F.col("label"))).first()
        rows.append((name, learn.count(), len(vocab.index), n, right, right / n if n else None))
    best = max(rows, key=lambda r: r[4])[0]  # the first of equals
    NaiveBayesBundle(*models[best], w.lemmatizer, w.classes).save(spark, f"{out}/bundle")
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "model string, n_learned long, n_terms int, n long, n_correct long, accuracy double, chosen boolean")
