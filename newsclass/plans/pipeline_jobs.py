"""End-to-end jobs: learn the vocabulary and a classifier from article text, then
evaluate it or classify new documents.

Training rows are written to the shared folder before fitting: the network
iterates over them up to 200 times, and a written table both avoids repeating
the text processing and survives the loss of an executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.hashing import is_train, text_fold
from newsclass.functions.libsvm import parse_lines
from newsclass.functions.ordering import utc_date
from newsclass.functions.text import plain_text
from newsclass.operators import corpus as C
from newsclass.operators.bootstrap import measures_with_intervals
from newsclass.operators.mlp import fit_mlp
from newsclass.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from newsclass.operators.term_bayes import TermBayesModel, fit_term_bayes
from newsclass.operators.vectors import document_cells
from newsclass.operators.vocabulary import Vocabulary, load_vocabulary, top_terms_per_class
from newsclass.plans.context import Workload
from newsclass.plans.crawl_jobs import topic_articles
from newsclass.plans.model_jobs import accuracy
from newsclass.plans.text_jobs import term_counts
from newsclass.plans.vector_jobs import built_vocabulary, corpus_vectors, incoming_vectors, training_lines
from newsclass.sources.bundle import ClassifierBundle, MlpBundle, NaiveBayesBundle
from newsclass.sources.files import read_documents, read_lines, read_vocabulary_file, write_text, write_vocabulary_file
from newsclass.sources.storage import run_dir, written

PREVIEW_ROWS = 20


def _training_rows(w: Workload, vocab: Vocabulary, out: str, articles: DataFrame | None = None) -> DataFrame:
    """Resolved articles with at least one vocabulary hit. All vectors are written and
    the empty ones dropped when reading back, so the filter never re-runs the work."""
    docs = None if articles is None else C.resolved_corpus(articles, w.classes).select("doc_id", "label", "text")
    corpus_vectors(w, vocab, docs).write.parquet(f"{out}/training_rows")
    return w.spark.read.parquet(f"{out}/training_rows").where(F.size("indices") > 0)


def _scored(model, vectors: DataFrame, w: Workload) -> DataFrame:
    scored = model.predict(vectors, "indices", "counts")
    return scored.withColumn("class_name", w.classes.name_of(F.col("prediction")))


def _incoming_result(model, w: Workload, vocab: Vocabulary, incoming: DataFrame | None = None) -> DataFrame:
    return (_scored(model, incoming_vectors(w, vocab, incoming), w)
            .select("doc_id", "prediction", "class_name", "probability"))


def fit_corpus_naive_bayes(w: Workload, out: str, articles: DataFrame | None = None) -> tuple[NaiveBayesModel, Vocabulary]:
    """Vocabulary and model learned from `articles`, by default the whole corpus."""
    vocab = built_vocabulary(w, articles)
    rows = _training_rows(w, vocab, out, articles)
    return fit_naive_bayes(rows, vocab.width, values="counts"), vocab


def fit_naive_bayes_at(w: Workload, out: str, times: list[int]) -> list[tuple[NaiveBayesModel, Vocabulary]]:
    """For each of `times` (microseconds, ascending), vocabulary and model learned from the articles added before it.

    However many times there are, terms are counted once, by the first time that knows their article, and texts are
    vectorised once, over the vocabularies of all times together."""
    added = F.unix_micros("added_at")
    since = F.size(F.filter(F.array(*map(F.lit, times)), lambda t: t <= added))
    known = w.tables.articles.where(added < times[-1]).withColumn("since", since)
    docs = C.resolved_corpus(known, w.classes, keep=("since",))
    counts = (term_counts(w, docs, ("since", "label")).withColumn("at", F.explode(F.sequence("since", F.lit(len(times) - 1))))
              .groupBy("at", "label", "term").agg(F.sum("n").alias("n")))
    top = top_terms_per_class(counts, by=("at", "label")).groupBy("term").agg(F.collect_set("at").alias("at"))
    terms = sorted(top.collect(), key=lambda r: r["term"])
    vocab = Vocabulary({r["term"]: i for i, r in enumerate(terms, 1)}, len(terms))
    corpus_vectors(w, vocab, docs.select("doc_id", "label", "since", "text")).write.parquet(f"{out}/training_rows")
    cells, fitted = w.spark.read.parquet(f"{out}/training_rows"), []
    for at in range(len(times)):
        kept = [i for i, r in enumerate(terms, 1) if at in r["at"]]
        own = Vocabulary({terms[i - 1]["term"]: n for n, i in enumerate(kept, 1)}, len(kept))
        fitted.append((fit_naive_bayes(_restricted(cells.where(F.col("since") <= at), kept), own.width, values="counts"), own))
    return fitted


def classify_incoming_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn vocabulary and naive Bayes from the corpus; assign every incoming document a topic."""
    w = Workload(spark, tables_dir)
    model, vocab = fit_corpus_naive_bayes(w, run_dir(spark, "classify_incoming_naive_bayes"))
    return _incoming_result(model, w, vocab)


def classify_incoming_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn vocabulary and the 5-4 network from the corpus; assign every incoming document a topic."""
    w = Workload(spark, tables_dir)
    vocab = built_vocabulary(w)
    rows = _training_rows(w, vocab, run_dir(spark, "classify_incoming_mlp"))
    model = fit_mlp(rows, vocab.width, values="counts")
    return _incoming_result(model, w, vocab)


def classify_incoming_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every incoming document a topic by all its content terms, not only by the most frequent ones of each class.

    The model is saved and loaded again, as a scoring job elsewhere would do."""
    w = Workload(spark, tables_dir)
    path = f"{run_dir(spark, 'classify_incoming_all_terms')}/model"
    learned = written(term_counts(w, C.resolved_corpus(w.tables.articles, w.classes), ("doc_id", "label")), "article-terms")
    fit_term_bayes(learned).save(path)
    docs = w.tables.incoming_documents.select("doc_id", "text").dropDuplicates(["doc_id"])
    scored = TermBayesModel.load(spark, path).predict(docs.select("doc_id"), term_counts(w, docs, ("doc_id",)))
    return scored.select("doc_id", "prediction", w.classes.name_of(F.col("prediction")).alias("class_name"), "probability")


def class_balance_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted topics per day of incoming documents beside the corpus's class shares."""
    w = Workload(spark, tables_dir)
    days = w.tables.incoming_documents.groupBy("doc_id").agg(utc_date(F.any_value("received_at")).alias("day"))
    counts = (classify_incoming_naive_bayes(spark, tables_dir).join(days, "doc_id")
              .groupBy("day", F.col("prediction").alias("label")).agg(F.count("*").alias("n")))
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    corpus = C.resolved_corpus(w.tables.articles, w.classes).groupBy("label").agg(F.count("*").alias("m"))
    corpus = corpus.crossJoin(corpus.agg(F.sum("m").alias("all"))).select("label", (F.col("m") / F.col("all")).alias("corpus_share"))  # one row each side of a class
    labels = totals.withColumn("label", F.explode(F.array(*map(F.lit, w.classes.labels))))
    n = F.coalesce("n", F.lit(0))
    return (labels.join(counts, ["day", "label"], "left").join(corpus, "label", "left")
            .select("day", "label", w.classes.name_of(F.col("label")).alias("class_name"), n.alias("n"), (n / F.col("total")).alias("share"),
                    F.coalesce("corpus_share", F.lit(0.0)).alias("corpus_share")))


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty incoming documents with the smallest ids, as classified by naive Bayes. Only these are scored."""
    w = Workload(spark, tables_dir)
    model, vocab = fit_corpus_naive_bayes(w, run_dir(spark, "preview_predictions"))
    docs = w.tables.incoming_documents
    first = docs.select("doc_id").distinct().orderBy("doc_id").limit(PREVIEW_ROWS)
    shown = incoming_vectors(w, vocab, docs.join(F.broadcast(first), "doc_id", "left_semi"))
    return _scored(model, shown, w).select("doc_id", "prediction", "class_name").orderBy("doc_id")


def train_naive_bayes_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train naive Bayes from the corpus, save it as a bundle, reload it and score incoming documents."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "train_naive_bayes_bundle")
    model, vocab = fit_corpus_naive_bayes(w, out)
    NaiveBayesBundle(model, vocab, w.lemmatizer, w.classes).save(spark, f"{out}/bundle")
    return score_with_bundle(NaiveBayesBundle.load(spark, f"{out}/bundle"), w.tables.incoming_documents)


def train_mlp_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the 5-4 network from the corpus, save it as a bundle, reload it and score incoming documents."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "train_mlp_bundle")
    vocab = built_vocabulary(w)
    model = fit_mlp(_training_rows(w, vocab, out), vocab.width, values="counts")
    MlpBundle(model, vocab, w.lemmatizer, w.classes).save(spark, f"{out}/bundle")
    return score_with_bundle(MlpBundle.load(spark, f"{out}/bundle"), w.tables.incoming_documents)


def score_with_bundle(bundle: ClassifierBundle, incoming: DataFrame) -> DataFrame:
    """(doc_id, prediction, class_name, probability) of documents, scored by a frozen bundle."""
    docs = incoming.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cells = document_cells(docs, bundle.lemmatizer, bundle.vocabulary).drop("text").dropDuplicates(["doc_id"])
    scored = bundle.model.predict(cells, "indices", "counts")
    return scored.select("doc_id", "prediction", bundle.classes.name_of(F.col("prediction")).alias("class_name"),
                         "probability")


def _holdout(w: Workload, out: str, **more: Column) -> tuple[DataFrame, Vocabulary]:
    """Vectors of both sides of the split, vocabulary learned on the training side only. `more` are other columns to keep."""
    docs = C.resolved_corpus(w.tables.articles, w.classes).withColumns({"_train": is_train(F.col("doc_id")), **more})
    vocab = built_vocabulary(w, w.tables.articles.where(is_train(F.col("doc_id"))))
    corpus_vectors(w, vocab, docs.select("doc_id", "label", "text", "_train", *more)).write.parquet(f"{out}/rows")
    return w.spark.read.parquet(f"{out}/rows").where(F.size("indices") > 0), vocab


def _holdout_naive_bayes(w: Workload, out: str, **more: Column) -> DataFrame:
    rows, vocab = _holdout(w, out, **more)
    model = fit_naive_bayes(rows.where("_train"), vocab.width, values="counts")
    return model.predict(rows.where(~F.col("_train")), "indices", "counts")


def evaluate_naive_bayes_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of naive Bayes with the vocabulary learned from the training side only."""
    w = Workload(spark, tables_dir)
    return accuracy(_holdout_naive_bayes(w, run_dir(spark, "evaluate_naive_bayes_from_text")))


def evaluate_naive_bayes_with_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of each class, of naive Bayes on held-out articles, with 95 % intervals.

    Articles whose texts differ only in white space or case count as one text when the intervals are worked out."""
    w = Workload(spark, tables_dir)
    judged = _holdout_naive_bayes(w, run_dir(spark, "evaluate_naive_bayes_with_intervals"), text_key=F.xxhash64(plain_text(F.col("text"))))
    found = measures_with_intervals(judged, F.col("text_key"))
    return found.select("measure", "label", w.classes.name_of(F.col("label")).alias("class_name"), "value", "low", "high")


def evaluate_mlp_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the 5-4 network with the vocabulary learned from the training side only."""
    w = Workload(spark, tables_dir)
    rows, vocab = _holdout(w, run_dir(spark, "evaluate_mlp_from_text"))
    model = fit_mlp(rows.where("_train"), vocab.width, values="counts")
    return accuracy(model.predict(rows.where(~F.col("_train")), "indices", "counts"))


def mispredicted_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out articles that naive Bayes assigns to the wrong class, with both class names."""
    w = Workload(spark, tables_dir)
    pred = _holdout_naive_bayes(w, run_dir(spark, "mispredicted_articles"))
    return (pred.where(F.col("prediction") != F.col("label"))
            .select("doc_id", "label", "prediction", w.classes.name_of(F.col("label")).alias("class_name"),
                    w.classes.name_of(F.col("prediction")).alias("predicted_class")))


def _restricted(cells: DataFrame, kept: list[int]) -> DataFrame:
    """Vectors with the features `kept` only, renumbered from 1; those left without any are dropped."""
    features = F.array(*map(F.lit, kept)).cast("array<int>")
    pairs = F.filter(F.arrays_zip("indices", "counts"), lambda c: F.array_contains(features, c["indices"]))
    return (cells.withColumn("_cells", pairs).where(F.size("_cells") > 0)
            .withColumn("indices", F.transform("_cells", lambda c: F.array_position(features, c["indices"]).cast("int")))
            .withColumn("counts", F.col("_cells.counts")).drop("_cells"))


def audit_corpus_labels(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Articles that naive Bayes puts into another class than their folder, the surest errors having the
    largest `margin`.

    Articles are split into folds by a hash of their text, so copies share a fold. Each fold is judged by a
    vocabulary and model learned from the others. Terms are counted once for each fold and summed over the
    others, and texts are vectorised once, over the vocabularies of all folds together.
    """
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "audit_corpus_labels")
    docs = C.resolved_corpus(w.tables.articles, w.classes).withColumn("fold", text_fold(F.col("text"), folds))
    judged = F.explode(F.array_remove(F.array(*map(F.lit, range(folds))), F.col("fold")))
    counts = (term_counts(w, docs, ("fold", "label")).withColumn("fold", judged)
              .groupBy("fold", "label", "term").agg(F.sum("n").alias("n")))
    terms = top_terms_per_class(counts, by=("fold", "label")).groupBy("term").agg(F.collect_set("fold").alias("folds")).collect()
    terms = sorted(terms, key=lambda r: r["term"])
    vocab = Vocabulary({r["term"]: i for i, r in enumerate(terms, 1)}, len(terms))
    corpus_vectors(w, vocab, docs.select("doc_id", "label", "fold", "text")).write.parquet(f"{out}/rows")
    cells = spark.read.parquet(f"{out}/rows")
    scored = []
    for fold in range(folds):
        kept = [i for i, r in enumerate(terms, 1) if fold in r["folds"]]
        rows = _restricted(cells, kept)
        model = fit_naive_bayes(rows.where(F.col("fold") != fold), len(kept), values="counts")
        scored.append(model.predict(rows.where(F.col("fold") == fold), "indices", "counts", margin_over="label"))
    wrong = reduce(DataFrame.union, scored).where(F.col("prediction") != F.col("label"))
    return wrong.select("doc_id", "fold", "label", w.classes.name_of(F.col("label")).alias("class_name"), "prediction",
                        w.classes.name_of(F.col("prediction")).alias("predicted_class"), "margin")


def classify_text_folders(spark: SparkSession, corpus_dir: str, unseen_dir: str, tables_dir: str) -> DataFrame:
    """Learn from text files in class folders and name the topic of every file of another folder.

    `corpus_dir` has a sub-folder of text files for each class; `tables_dir` holds the class legend, lemma
    tables and stop words. The vocabulary and the training rows are written as text files and read back, so
    they can be kept or exchanged. `doc_id` is a file's name without its ending.
    """
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "classify_text_folders")
    folder = F.element_at(F.split("doc_id", "/"), -2)
    read_documents(spark, corpus_dir).withColumn("class_dir", folder).write.parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")

    learned = built_vocabulary(w, docs)
    write_vocabulary_file(learned.to_frame(spark), f"{out}/features_file")
    vocab = Vocabulary.from_frame(load_vocabulary(read_vocabulary_file(spark, f"{out}/features_file")))
    corpus_vectors(w, vocab, C.resolved_corpus(docs, w.classes)).write.parquet(f"{out}/vectors")
    write_text(training_lines(spark.read.parquet(f"{out}/vectors")), f"{out}/classify_input")
    rows = parse_lines(read_lines(spark, f"{out}/classify_input"), "line", list(w.classes.labels), vocab.width)
    model = fit_naive_bayes(rows.where("error IS NULL"), vocab.width)

    name = F.regexp_extract("doc_id", r"([^/]*?)(\.[^./]*)?$", 1)
    unseen = read_documents(spark, unseen_dir).withColumn("doc_id", name)
    return _incoming_result(model, w, vocab, unseen)


def classify_pages_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits → extracted articles → naive Bayes topic, compared with the search term's class."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "classify_pages_end_to_end")
    model, vocab = fit_corpus_naive_bayes(w, out)
    hits = topic_articles(w).select("response_id", "ordinal", "url", "class_name", "text")
    cells = document_cells(hits, w.lemmatizer, vocab).drop("text")
    scored = model.predict(cells, "indices", "counts")
    label = w.classes.label_of_name(F.col("class_name"))
    return scored.select("response_id", "ordinal", "url", label.alias("label"), "prediction",
                         w.classes.name_of(F.col("prediction")).alias("predicted_class"),
                         (F.col("prediction") == label).alias("agrees"))
