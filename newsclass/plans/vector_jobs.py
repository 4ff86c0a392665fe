"""Jobs that turn documents into count vectors over a vocabulary.

Vectorising is a per-document projection with the vocabulary and lemmatiser
inlined, so the corpus is never shuffled; only de-duplication of re-delivered
incoming documents shuffles, and it moves the small vectors, not the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.operators import corpus as C
from newsclass.operators import vectors as VE
from newsclass.operators import vocabulary as V
from newsclass.operators.vocabulary import Vocabulary
from newsclass.plans.context import Workload
from newsclass.plans.text_jobs import built_vocabulary_frame
from newsclass.sources.files import write_text, write_vocabulary_file
from newsclass.sources.storage import run_dir


def built_vocabulary(w: Workload, articles: DataFrame | None = None) -> Vocabulary:
    return Vocabulary.from_frame(built_vocabulary_frame(w, articles))


def frozen_vocabulary(w: Workload) -> Vocabulary:
    return Vocabulary.from_frame(V.load_vocabulary(w.tables.feature_terms), w.feature_width)


def corpus_vectors(w: Workload, vocab: Vocabulary, docs: DataFrame | None = None) -> DataFrame:
    """(doc_id, label, indices, counts) for resolved articles (all of them, hits or not).

    `docs` defaults to the resolved corpus; other columns it carries are kept."""
    if docs is None:
        docs = C.resolved_corpus(w.tables.articles, w.classes).select("doc_id", "label", "text")
    return VE.document_cells(docs, w.lemmatizer, vocab).drop("text")


def incoming_vectors(w: Workload, vocab: Vocabulary, incoming: DataFrame | None = None) -> DataFrame:
    """(doc_id, indices, counts): one row per distinct incoming doc_id (copies give one row)."""
    if incoming is None:
        incoming = w.tables.incoming_documents
    cells = VE.document_cells(incoming.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                              w.lemmatizer, vocab).drop("text")
    return cells.dropDuplicates(["doc_id"])


def training_lines(vectors: DataFrame) -> DataFrame:
    """(doc_id, label, n_terms, line) for documents with at least one vocabulary hit."""
    return (vectors.where(F.size("indices") > 0)
            .select("doc_id", "label", F.size("indices").cast("int").alias("n_terms"),
                    VE.sparse_libsvm_line(F.col("label"), F.col("indices"), F.col("counts")).alias("line")))


def match_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of the resolved corpus whose lemma is a built-vocabulary term."""
    w = Workload(spark, tables_dir)
    vocab = built_vocabulary(w)
    occ = C.token_occurrences(C.resolved_corpus(w.tables.articles, w.classes), w.lemmatizer)
    return (occ.select("doc_id", "pos", F.col("lemma").alias("term"),
                       VE.feature_index_of(vocab, "lemma").alias("feature_index"))
            .where(F.col("feature_index").isNotNull()))


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency per labelled article and vocabulary feature, non-zero cells only."""
    w = Workload(spark, tables_dir)
    vec = corpus_vectors(w, built_vocabulary(w))
    return (vec.select("doc_id", F.explode(F.arrays_zip("indices", "counts")).alias("c"))
            .select("doc_id", F.col("c.indices").alias("feature_index"), F.col("c.counts").alias("n")))


def empty_vector_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: articles, and those without any vocabulary term (absent from training)."""
    w = Workload(spark, tables_dir)
    vec = corpus_vectors(w, built_vocabulary(w))
    return (vec.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.size("indices") == 0).alias("n_empty"))
            .select("label", "n_docs", "n_empty", (F.col("n_empty") / F.col("n_docs")).alias("share_empty")))


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the vocabulary (top 40 per class) and write one LIBSVM row per article.

    Writes, under one run folder: the vocabulary file, the training rows as LIBSVM
    text, the rows as a table, and the articles whose folder names no class.
    """
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "build_training_set")
    vocab = built_vocabulary(w)
    write_vocabulary_file(vocab.to_frame(spark), f"{out}/features_file")
    C.unresolved_articles(w.tables.articles, w.classes).write.parquet(f"{out}/unresolved")
    # All vectors are written first and the empty ones dropped from the written table:
    # a filter on the fresh vectors would be evaluated with a second copy of the work.
    corpus_vectors(w, vocab).write.parquet(f"{out}/vectors")
    training_lines(spark.read.parquet(f"{out}/vectors")).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_text(rows, f"{out}/classify_input")
    return rows


def featurize_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense LIBSVM lines (placeholder label 1) of incoming documents over the frozen vocabulary."""
    w = Workload(spark, tables_dir)
    vocab = frozen_vocabulary(w)
    out = run_dir(spark, "featurize_unseen")
    vec = incoming_vectors(w, vocab)
    lines = vec.select("doc_id", VE.dense_libsvm_line(
        "1", VE.dense_counts(F.col("indices"), F.col("counts"), vocab.width)).alias("line"))
    lines.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_text(rows, f"{out}/fileclassify")
    return rows


def dense_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count cell per incoming document and frozen-vocabulary index, zeros included.

    Each document's dense array is exploded in place, so the V cells per document
    come from a generator, not from a cross join with the vocabulary.
    """
    w = Workload(spark, tables_dir)
    vocab = frozen_vocabulary(w)
    vec = incoming_vectors(w, vocab)
    dense = VE.dense_counts(F.col("indices"), F.col("counts"), vocab.width)
    return (vec.select("doc_id", F.posexplode(dense).alias("p", "n"))
            .select("doc_id", (F.col("p") + 1).cast("int").alias("feature_index"), "n"))


def sparse_document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming document's non-zero counts as one sparse vector of width V."""
    w = Workload(spark, tables_dir)
    vocab = frozen_vocabulary(w)
    vec = incoming_vectors(w, vocab)
    return vec.select("doc_id", F.lit(vocab.width).cast("int").alias("size"),
                      F.col("indices").cast("array<int>").alias("indices"),
                      F.col("counts").cast("array<bigint>").alias("counts"))


def vocabulary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the learned vocabulary versus the frozen vocabulary file."""
    w = Workload(spark, tables_dir)
    built = built_vocabulary_frame(w).select("term", F.col("feature_index").alias("built_index"))
    frozen = V.load_vocabulary(w.tables.feature_terms).select("term", F.col("feature_index").alias("frozen_index"))
    both = built.join(frozen, "term", "full_outer")
    status = (F.when(F.col("built_index").isNotNull() & F.col("frozen_index").isNotNull(), "both")
              .when(F.col("built_index").isNotNull(), "built_only").otherwise("frozen_only"))
    return both.select("term", "built_index", "frozen_index", status.alias("status"))
