"""Corpus jobs: each takes (spark, tables_dir) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.llm import decontaminate, embeddings, language, mixing, packing, quality, repeats, secret_scan, sharding, simhash, whitening
from newsclass.llm.work import read, written
from newsclass.sources.storage import run_dir


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold of a document, from 0, by its id's text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return (read(spark, tables_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
            .select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                    F.sha2(listed(F.filter("found", lambda s: s.kind != "novel")).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pieces(read(spark, tables_dir, "documents"), tokenizer)
    return (packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    documents = read(spark, tables_dir, "documents")
    model = language.fit(documents.where(fold("doc_id", 5) != 0))
    return (documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), language.predictions(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its shingles found."""
    return decontaminate.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document, and its place there, so that shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = written(read(spark, tables_dir, "documents")
                    .select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    return (sharding.shard(sized, shards, run_dir(spark, "slot-map"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector among those of its label, by cosine of 0.93 and more."""
    return (embeddings.near_duplicates(read(spark, tables_dir, "embeddings"), least=0.93)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality classifier, learned from the labels of two thirds of the documents."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(fold("doc_id", 3) != 1)
    return quality.fit(read(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of them is held out from learning."""
    model = quality_model(spark, tables_dir)
    return (read(spark, tables_dir, "documents")
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality.scores(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of four-word shingles."""
    return (simhash.near_duplicates(read(spark, tables_dir, "documents"), distance=4, words=4)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more that occur earlier."""
    return (repeats.without_repeats(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four main components of all, scaled to equal variance."""
    return whitening.whitened(read(spark, tables_dir, "embeddings"), most=4)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 3, 1 and 2 in turn."""
    return (mixing.mix(read(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
