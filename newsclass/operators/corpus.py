"""Corpus operators: labelling, lines, tokens, lemmas and content terms.

Everything here is a narrow projection or a generator over one article at a
time, except the explicitly distinct `lemmatize_tokens`, so an article never
leaves the partition it was read into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.functions.lemma import Lemmatizer
from newsclass.functions.text import is_content_shape, split_lines, text_or_empty, tokenize
from newsclass.operators.classes import Classes, StopWords


def labelled_corpus(articles: DataFrame, classes: Classes, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, *keep, label, class_name, valid, text): every article with its resolved class.

    `valid` is false for folders that name no class (label and class_name null).
    Null text becomes ''; the text is otherwise unchanged.
    """
    label = classes.label_of_folder(F.col("class_dir"))
    return (articles
            .select("doc_id", *keep, label.alias("label"), text_or_empty(F.col("text")).alias("text"))
            .select("doc_id", *keep, "label", classes.name_of(F.col("label")).alias("class_name"),
                    F.col("label").isNotNull().alias("valid"), "text"))


def resolved_corpus(articles: DataFrame, classes: Classes, keep: tuple[str, ...] = ()) -> DataFrame:
    """Articles whose class resolves: (doc_id, *keep, label, class_name, text)."""
    return labelled_corpus(articles, classes, keep).where("valid").drop("valid")


def unresolved_articles(articles: DataFrame, classes: Classes) -> DataFrame:
    """Articles set apart because their folder names no class."""
    return (articles.select("doc_id", "path", "class_dir")
            .where(classes.label_of_folder(F.col("class_dir")).isNull()))


def article_lines(articles: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): one row per line of every article, numbered from 1."""
    return (articles.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("p", "line"))
            .select("doc_id", (F.col("p") + 1).cast("int").alias("line_no"), "line"))


def tokenize_articles(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, tokens): lower-cased word tokens of each document."""
    return docs.select("doc_id", tokenize(F.col(text_col)).alias("tokens"))


def token_occurrences(docs: DataFrame, lemmatizer: Lemmatizer, text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, *keep, pos, token, lemma): one row per token occurrence, pos from 1."""
    exploded = (docs.select("doc_id", *keep, F.posexplode(tokenize(F.col(text_col))).alias("p", "token"))
                .select("doc_id", *keep, (F.col("p") + 1).cast("int").alias("pos"), "token"))
    return lemmatizer.with_lemma(exploded, "token", "lemma")


def lemmatize_tokens(docs: DataFrame, lemmatizer: Lemmatizer, text_col: str = "text") -> DataFrame:
    """(token, lemma) for every distinct token of the documents."""
    tokens = docs.select(F.explode(tokenize(F.col(text_col))).alias("token"))
    return lemmatizer.lemma_table(tokens, "token")


def content_terms(occurrences: DataFrame, stop_words: StopWords) -> DataFrame:
    """Occurrences whose lemma is a content term, with the lemma as `term`.

    A content term is letters only, at least three characters long and on no
    stop list; the test applies to the lemma, not the token.
    """
    shaped = occurrences.where(is_content_shape(F.col("lemma"))).withColumnRenamed("lemma", "term")
    return stop_words.drop_stop_words(shaped, "term")


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of `df` whose boolean column `flag` is true, without the flag column.

    The rows pass through a generator (each row becomes a 0- or 1-element array),
    which a filter cannot be pushed below: a plain `where` on a computed column is
    moved under the projection that computes it, with the computation inlined,
    and the work (a parse, a vectorisation) would run twice.
    """
    cols = [c for c in df.columns if c != flag]
    packed = F.filter(F.array(F.struct(*cols, F.col(flag).alias("_keep"))), lambda r: r["_keep"])
    return df.select(F.inline(packed)).drop("_keep")
