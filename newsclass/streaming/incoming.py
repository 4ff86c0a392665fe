"""Structured Streaming jobs over arriving documents and search responses.

Exactly-once, also across restarts, comes from two mechanisms:

* Spark's file sink, whose commit log makes every micro-batch's files visible
  exactly once; or, for changing counts and several outputs, `foreachBatch`
  writing each batch to its own folder with overwrite, so a batch re-run after
  a failure replaces its own output instead of adding to it.
* Checkpointed state: re-delivered doc_ids are dropped by a stateful
  `dropDuplicates`, and hourly counts live in windowed aggregation state.

Checkpoints and outputs sit in folders that are stable for a given job and
input, under the shared checkpoint folder, so calling a job again resumes it.
State for de-duplication grows with the number of distinct ids; on a cluster,
run it with the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from newsclass.functions.ordering import utc_date
from newsclass.operators import crawl as CR
from newsclass.operators import vectors as VE
from newsclass.plans.context import Workload
from newsclass.plans.crawl_jobs import articles_of
from newsclass.plans.pipeline_jobs import fit_corpus_naive_bayes, fit_naive_bayes_at
from newsclass.plans.vector_jobs import frozen_vocabulary
from newsclass.sources.bundle import NaiveBayesBundle
from newsclass.sources.storage import run_dir, shared_dir
from newsclass.sources.tables import SCHEMAS, table_path

LATE_AFTER = "24 hours"
WINDOW = "1 hour"


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table read as a stream of its Parquet files, with the declared schema.

    A table stored as a folder of files streams that folder (new files are new
    input); a table stored as one file streams its folder filtered to that name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    path = table_path(tables_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable folder of a streaming job over one input folder."""
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/newsclass-stream/{job}/{key}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException:
        return False


def frozen_bundle(spark: SparkSession, w: Workload, path: str) -> NaiveBayesBundle:
    """The naive Bayes bundle at `path`, trained from the corpus and saved on first use.

    Each attempt trains in a folder of its own, and the part that marks a bundle as complete is
    written last, so a job stopped while training starts over when it is called again."""
    if _exists(spark, f"{path}/model"):
        return NaiveBayesBundle.load(spark, path)
    model, vocab = fit_corpus_naive_bayes(w, run_dir(spark, "bundle-training"))
    bundle = NaiveBayesBundle(model, vocab, w.lemmatizer, w.classes)
    bundle.save(spark, path)
    return bundle


def _scored(bundle: NaiveBayesBundle, docs: DataFrame) -> DataFrame:
    cells = VE.document_cells(docs.withColumn("text", F.coalesce("text", F.lit(""))),
                              bundle.lemmatizer, bundle.vocabulary)
    scored = bundle.model.predict(cells, "indices", "counts")
    return scored.withColumn("class_name", bundle.classes.name_of(F.col("prediction")))


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- classify arriving documents ------------------------------------------------------

def classify_stream(stream: DataFrame, bundle: NaiveBayesBundle, output: str, checkpoint: str):
    """Start a query scoring each distinct doc_id once and appending it to `output`."""
    docs = stream.select("doc_id", "received_at", "text").dropDuplicates(["doc_id"])
    scored = _scored(bundle, docs).select("doc_id", "received_at", "prediction", "class_name", "probability")
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))


def stream_classify_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify incoming documents read as a stream with a frozen naive Bayes bundle."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_classify_incoming", tables_dir)
    bundle = frozen_bundle(spark, w, f"{base}/bundle")
    run_to_end(classify_stream(stream_table(spark, tables_dir, "incoming_documents"), bundle,
                         f"{base}/predictions", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/predictions")


# ---- classify with a model of each month -----------------------------------------------

def monthly_bundles(w: Workload, folder: str, months: list[dt.date]) -> dict[dt.date, NaiveBayesBundle]:
    """The models of `months` (ascending), each learned from the articles added before it began (UTC). Each month has a version of
    its own below `folder`, which is trained when it is first needed and never changes. Those needed at once are trained together."""
    paths = {m: f"{folder}/month={m:%Y-%m}" for m in months}
    known = {m: NaiveBayesBundle.load(w.spark, path) for m, path in paths.items() if _exists(w.spark, f"{path}/model")}
    new = [m for m in months if m not in known]
    begin = [int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for m in new]
    for m, (model, vocab) in zip(new, fit_naive_bayes_at(w, run_dir(w.spark, "bundle-training"), begin) if new else []):
        known[m] = NaiveBayesBundle(model, vocab, w.lemmatizer, w.classes)
        known[m].save(w.spark, paths[m])
    return known


def newest_model_stream(stream: DataFrame, w: Workload, base: str):
    """Start a query scoring each distinct doc_id once, by the model of the month in which it was received."""
    month = F.trunc(utc_date(F.col("received_at")), "month")
    docs = stream.select("doc_id", "received_at", "text").dropDuplicates(["doc_id"]).withColumn("model_month", month)
    none = {"prediction": "int", "class_name": "string", "probability": "array<double>"}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unscored = lambda df: df.withColumns({c: F.lit(None).cast(t) for c, t in none.items()})
        scored = unscored(batch.drop("text").where("false"))
        months = [m for (m,) in batch.select("model_month").distinct().orderBy("model_month").collect()]
        for m, bundle in monthly_bundles(w, f"{base}/models", months).items():
            own = batch.where(F.col("model_month") == m)
            scored = scored.unionByName((_scored(bundle, own) if bundle.model.labels else unscored(own)).select(scored.columns))
        scored.write.mode("overwrite").parquet(f"{base}/predictions/batch={batch_id}")
        batch.unpersist()

    return (docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True).start())


def stream_classify_newest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify arriving documents with a model that is retrained every month, while the stream goes on."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_classify_newest_model", tables_dir)
    run_to_end(newest_model_stream(stream_table(spark, tables_dir, "incoming_documents"), w, base))
    return (spark.read.parquet(f"{base}/predictions")
            .select("doc_id", "received_at", "model_month", "prediction", "class_name", "probability"))


# ---- featurize arriving documents --------------------------------------------------

def featurize_stream(stream: DataFrame, w: Workload, output: str, checkpoint: str):
    """Start a query writing each distinct doc_id's dense LIBSVM line once.

    Each micro-batch goes to its own folder, as a table and as LIBSVM text.
    """
    vocab = frozen_vocabulary(w)
    docs = stream.select("doc_id", "text").dropDuplicates(["doc_id"])
    cells = VE.document_cells(docs.withColumn("text", F.coalesce("text", F.lit(""))), w.lemmatizer, vocab)
    lines = cells.select("doc_id", VE.dense_libsvm_line(
        "1", VE.dense_counts(F.col("indices"), F.col("counts"), vocab.width)).alias("line"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        rows = batch.sparkSession.read.parquet(f"{output}/rows/batch={batch_id}")
        rows.select("line").write.mode("overwrite").text(f"{output}/libsvm/batch={batch_id}")

    return (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_featurize_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense LIBSVM lines of arriving documents over the frozen vocabulary, written continuously."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_featurize_incoming", tables_dir)
    run_to_end(featurize_stream(stream_table(spark, tables_dir, "incoming_documents"), w, f"{base}/out",
                          f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out/rows").select("doc_id", "line")


# ---- hourly counts per predicted topic -------------------------------------------------

def is_late() -> F.Column:
    return F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {LATE_AFTER}")


def class_counts_streams(stream: DataFrame, bundle: NaiveBayesBundle, base: str):
    """Start the two queries: late documents to their own table, and hourly counts of
    on-time documents per predicted label in window state.

    There is no watermark, as files may arrive in any order: the state holds one count per hour
    and label, which is small for years of documents."""
    docs = stream.select("doc_id", "submitted_at", "received_at", "text").dropDuplicates(["doc_id"])
    late = (docs.drop("text").where(is_late()).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{base}/checkpoint-late").trigger(availableNow=True)
            .start(f"{base}/late"))
    counts = (_scored(bundle, docs.where(~is_late()))
              .groupBy(F.window("submitted_at", WINDOW).alias("w"), F.col("prediction").alias("label"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "label", "n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}")

    hourly = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{base}/checkpoint-counts").trigger(availableNow=True).start())
    return late, hourly


def stream_class_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of arriving documents per predicted topic; over-a-day-late ones set apart."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_class_counts_hourly", tables_dir)
    bundle = frozen_bundle(spark, w, f"{base}/bundle")
    stream = stream_table(spark, tables_dir, "incoming_documents")
    for q in class_counts_streams(stream, bundle, base):
        run_to_end(q)
    return hourly_counts_from_state(spark, base, bundle)


def hourly_counts_from_state(spark: SparkSession, base: str, bundle: NaiveBayesBundle) -> DataFrame:
    """Final hourly counts from the emissions under `base`: update mode re-emits a window
    whenever its count changes, so each window's emission of the highest batch is final."""
    emitted = spark.read.parquet(f"{base}/counts")
    latest = emitted.groupBy("window_start", "label").agg(F.max(F.struct("batch", "n")).alias("m"))
    return latest.select("window_start", "label", bundle.classes.name_of(F.col("label")).alias("class_name"),
                         F.col("m.n").alias("n"))


# ---- daily accuracy against reviewers' topics ------------------------------------------------

def reviews_stream(stream: DataFrame, bundle: NaiveBayesBundle, output: str, checkpoint: str):
    """Start a query appending every review whose topic names a class to `output`."""
    label = bundle.classes.label_of_folder(F.col("topic"))
    return (stream.select("review_id", "doc_id", "reviewed_at", label.alias("label")).where(F.col("label").isNotNull())
            .writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))


def daily_accuracy(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """(day, n, n_correct, accuracy) of reviewed documents; a document's latest review counts."""
    latest = reviews.groupBy("doc_id").agg(F.max(F.struct("reviewed_at", "review_id", "label")).alias("r"))
    right = F.col("prediction") == F.col("r.label")
    return (predictions.join(latest, "doc_id").groupBy(utc_date(F.col("received_at")).alias("day"))
            .agg(F.count("*").alias("n"), F.count_if(right).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def stream_accuracy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of the streaming classifier, measured against the topics reviewers gave.

    Documents and reviews arrive as two streams, each stored exactly once. The report joins what both have
    stored, so a late review or document corrects days already reported."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_accuracy_daily", tables_dir)
    bundle = frozen_bundle(spark, w, f"{base}/bundle")
    run_to_end(classify_stream(stream_table(spark, tables_dir, "incoming_documents"), bundle,
                         f"{base}/predictions", f"{base}/checkpoint"))
    run_to_end(reviews_stream(stream_table(spark, tables_dir, "document_reviews"), bundle,
                        f"{base}/reviews", f"{base}/checkpoint-reviews"))
    return daily_accuracy(spark.read.parquet(f"{base}/predictions"), spark.read.parquet(f"{base}/reviews"))


# ---- crawl to articles on a stream of responses ------------------------------------------

def responses_stream(stream: DataFrame, base: str):
    """Start a query storing every response once, those with a bad status or body apart from the rest."""
    d = CR.with_docs(stream).withColumn("apart", F.col("reason").isNotNull())
    return (d.drop("docs", "reason").writeStream.format("parquet").outputMode("append").partitionBy("apart")
            .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/responses"))


def stored_articles(spark: SparkSession, w: Workload, base: str) -> DataFrame:
    """The crawl's article rows from the responses stored under `base`, joined with the fetch log as it
    stands now; written partitioned by class_name and split. The earliest request of a page counts,
    whenever it arrived."""
    stored = spark.read.schema(T.StructType([*SCHEMAS["search_responses"], T.StructField("apart", T.BooleanType())])).parquet(f"{base}/responses").where("not apart").drop("apart")
    out = run_dir(spark, "stream_extract_articles")
    articles = articles_of(w, stored)
    articles.write.partitionBy("class_name", "split").parquet(out)
    return spark.read.schema(articles.schema).parquet(out).select(articles.columns)


def stream_extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl-to-article job over search responses read as a stream."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_extract_articles", tables_dir)
    run_to_end(responses_stream(stream_table(spark, tables_dir, "search_responses"), base))
    return stored_articles(spark, w, base)
