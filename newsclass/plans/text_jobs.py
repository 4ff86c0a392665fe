"""Jobs over the labelled corpus: reading, tokens, lemmas, content terms, vocabulary.

Each job takes a SparkSession and the folder holding the input tables and returns
a DataFrame; jobs that must also leave files behind write them under the shared
checkpoint folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.hashing import split_name
from newsclass.functions.text import plain_text, tokenize
from newsclass.operators import corpus as C
from newsclass.operators.heavy_hitters import approximate_top_terms
from newsclass.operators import vocabulary as V
from newsclass.operators.splits import split_groups
from newsclass.plans.context import Workload
from newsclass.sources.files import write_vocabulary_file
from newsclass.sources.storage import run_dir


def _content_terms(w: Workload, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    occ = C.token_occurrences(docs, w.lemmatizer, keep=keep).drop("token")
    return C.content_terms(occ, w.stop_words)


def load_labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its class resolved from the folder name; `valid` flags the rest."""
    w = Workload(spark, tables_dir)
    return C.labelled_corpus(w.tables.articles, w.classes)


def article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every article (LF, CR LF or CR separated)."""
    return C.article_lines(Workload(spark, tables_dir).tables.articles)


def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens of every article."""
    return C.tokenize_articles(Workload(spark, tables_dir).tables.articles)


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of every article, with position and noun lemma."""
    w = Workload(spark, tables_dir)
    return C.token_occurrences(w.tables.articles, w.lemmatizer).select("doc_id", "pos", "token", "lemma")


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The noun lemma of every distinct token of the corpus."""
    w = Workload(spark, tables_dir)
    return C.lemmatize_tokens(w.tables.articles, w.lemmatizer)


def content_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences whose lemma is a content word: letters only, 3+ characters, no stop word."""
    w = Workload(spark, tables_dir)
    return _content_terms(w, w.tables.articles).select("doc_id", "pos", "term")


def term_counts(w: Workload, docs: DataFrame, by: tuple[str, ...] = ("label",)) -> DataFrame:
    """(*by, term, n): content terms of each group of documents.

    Occurrences are counted by group and token before lemmas are looked up, so a frequent word is
    one row for each task and group."""
    tokens = docs.select(*by, F.explode(tokenize(F.col("text"))).alias("token")).groupBy(*by, "token").agg(F.count("*").alias("n"))
    terms = C.content_terms(w.lemmatizer.with_lemma(tokens).drop("token"), w.stop_words)
    return terms.groupBy(*by, "term").agg(F.sum("n").alias("n"))


def class_term_counts_frame(w: Workload, articles: DataFrame | None = None) -> DataFrame:
    return term_counts(w, C.resolved_corpus(articles if articles is not None else w.tables.articles, w.classes))


def class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of every content term per class (copies count again)."""
    return class_term_counts_frame(Workload(spark, tables_dir))


def top_terms_frame(w: Workload, articles: DataFrame | None = None, k: int = V.TOP_K) -> DataFrame:
    top = V.top_terms_per_class(class_term_counts_frame(w, articles), k)
    return top.select("label", w.classes.name_of(F.col("label")).alias("class_name"), "rank", "term", "n")


def top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 most frequent content terms of each class, with counts and ranks."""
    return top_terms_frame(Workload(spark, tables_dir))


def built_vocabulary_frame(w: Workload, articles: DataFrame | None = None) -> DataFrame:
    return V.number_vocabulary(top_terms_frame(w, articles))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of the per-class top-40 lists, numbered 1..V by term; also
    written as a one-term-per-line text file in index order."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "build_vocabulary")
    vocab = built_vocabulary_frame(w)
    vocab.write.parquet(f"{out}/table")
    vocab = spark.read.parquet(f"{out}/table")
    write_vocabulary_file(vocab, f"{out}/features_file")
    return vocab


def load_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the frozen vocabulary file with their 1-based feature indices."""
    return V.load_vocabulary(Workload(spark, tables_dir).tables.feature_terms)


def split_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test side of every resolved article by a stable hash of its id."""
    w = Workload(spark, tables_dir)
    docs = C.resolved_corpus(w.tables.articles, w.classes)
    return docs.select("doc_id", "label", split_name(F.col("doc_id")).alias("split"))


def split_corpus_without_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test side of every resolved article: a fifth of each class, all copies of a text on one side."""
    w = Workload(spark, tables_dir)
    docs = C.resolved_corpus(w.tables.articles, w.classes)
    alike = plain_text(F.col("text"))
    group = F.when(alike != "", F.sha2(alike, 256)).otherwise(F.concat(F.lit("blank "), F.col("doc_id").cast("string")))
    return split_groups(docs.select("doc_id", "label", group.alias("group")))


def _content_counts(w: Workload, docs: DataFrame) -> DataFrame:
    """`docs` with the number of content terms and of distinct ones."""
    counts = (_content_terms(w, docs.select("doc_id", "text")).groupBy("doc_id", "term").count()
              .groupBy("doc_id").agg(F.sum("count").alias("n_content"), F.count("*").alias("n_distinct_content")))
    return docs.join(counts, "doc_id", "left").fillna(0, ["n_content", "n_distinct_content"])


def document_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: characters, tokens, content terms and distinct content terms."""
    w = Workload(spark, tables_dir)
    docs = w.tables.articles.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.size(tokenize(F.col("text"))).cast("bigint").alias("n_tokens"), "text")
    return _content_counts(w, sized).select("doc_id", "n_chars", "n_tokens", "n_content", "n_distinct_content")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per class and split, and how many of them carry no content term."""
    w = Workload(spark, tables_dir)
    docs = C.resolved_corpus(w.tables.articles, w.classes)
    return (_content_counts(w, docs).groupBy("label", split_name(F.col("doc_id")).alias("split"))
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_if(F.col("n_content") == 0).alias("n_no_content"))
            .select("label", "split", w.classes.name_of(F.col("label")).alias("class_name"),
                    "n_docs", "n_no_content"))


def duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts held by two or more articles, with their ids and distinct resolved labels.

    Articles are grouped by a SHA-256 digest and the length of their text, so
    only fixed-size keys and ids cross the shuffle, never the texts.
    """
    w = Workload(spark, tables_dir)
    arts = w.tables.articles.where(F.col("text").isNotNull() & (F.col("text") != ""))
    keyed = arts.select("doc_id", F.sha2("text", 256).alias("h"), F.length("text").alias("len"),
                        w.classes.label_of_folder(F.col("class_dir")).alias("label"))
    grouped = keyed.groupBy("h", "len").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    return (grouped.where(F.col("n_docs") >= 2)
            .select("first_doc_id", "doc_ids", "n_docs", "labels",
                    (F.size("labels") > 1).alias("conflicting")))


def near_duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of articles, of the corpus and a later crawl, whose texts differ only in white space or case.

    Articles are grouped by digests, so texts are never shuffled.
    """
    w = Workload(spark, tables_dir)
    both = w.tables.articles.unionByName(w.tables.recrawled_articles)
    keyed = (both.select("doc_id", w.classes.label_of_folder(F.col("class_dir")).alias("label"), F.sha2("text", 256).alias("exact"), plain_text(F.col("text")).alias("plain"))
             .where(F.col("plain") != "").select("doc_id", "label", "exact", F.sha2("plain", 256).alias("alike")))
    groups = keyed.groupBy("alike").agg(
        F.min("doc_id").alias("first_doc_id"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        F.count("*").alias("n_docs"), F.count_distinct("exact").alias("n_texts"), F.array_sort(F.collect_set("label")).alias("labels"))
    return groups.where("n_texts > 1").drop("alike").withColumn("conflicting", F.size("labels") > 1)


def approx_top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top 40 content terms per class from one bounded-memory pass.

    Each estimate is within 0.001 of the class's content-term occurrences of the exact count.
    """
    w = Workload(spark, tables_dir)
    docs = C.resolved_corpus(w.tables.articles, w.classes)
    top = approximate_top_terms(_content_terms(w, docs, keep=("label",)), V.TOP_K)
    return top.select("label", w.classes.name_of(F.col("label")).alias("class_name"), "term", "n_est", "rank")


def dedupe_incoming_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incoming doc_id with the number of delivered copies.

    Copies are exact, so any row of a doc_id represents it; the aggregation keeps
    one per map task before the shuffle.
    """
    docs = Workload(spark, tables_dir).tables.incoming_documents
    return docs.groupBy("doc_id").agg(
        F.any_value("name", ignoreNulls=True).alias("name"), F.any_value("text", ignoreNulls=True).alias("text"),
        F.any_value("submitted_at").alias("submitted_at"), F.any_value("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_copies"))
