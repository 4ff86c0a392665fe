"""Count vectors over a vocabulary, and their LIBSVM text form.

The forms of all vocabulary terms are looked up once. Vectorising is then a per-document
projection: tokens → feature indices → (indices, counts) arrays, all in JVM expressions,
with no shuffle, whatever the size of the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsclass.functions.lemma import Lemmatizer
from newsclass.functions.sql_text import sql_ident, sql_in, sql_string_map
from newsclass.functions.text import tokenize
from newsclass.operators.vocabulary import Vocabulary


def _vocab_map_sql(vocab: Vocabulary) -> str:
    return sql_string_map(sorted(vocab.index.items()))


def feature_index_of(vocab: Vocabulary, term_col: str) -> Column:
    """Feature index of the string column named `term_col`, null outside the vocabulary."""
    if not vocab.index:
        return F.lit(None).cast("int")
    return F.expr(f"CAST(try_element_at({_vocab_map_sql(vocab)}, {sql_ident(term_col)}) AS INT)")


def document_cells(docs: DataFrame, lemmatizer: Lemmatizer, vocab: Vocabulary,
                   text_col: str = "text") -> DataFrame:
    """Add `indices` (ascending 1-based feature indices) and `counts` (bigint) to each row.

    A token counts at an index when its lemma is that index's term; no other
    filter applies. Documents without a hit get empty arrays.
    """
    forms = sorted((token, vocab.index[lemma]) for token, lemma in lemmatizer.forms_of(sorted(vocab.index)).items())
    hits = F.expr(f"transform(filter(_tokens, _t -> {sql_in('_t', [t for t, _ in forms])}), "
                  f"_t -> CAST(try_element_at({sql_string_map(forms)}, _t) AS INT))") if forms else F.array().cast("array<int>")
    # Counts are run lengths of the sorted hits: the first position of each distinct
    # index comes from a native array scan, so no per-index lambda walks all hits.
    sorted_hits = F.col("_hits")
    firsts = F.col("_firsts")
    end = F.size(sorted_hits).cast("long") + 1
    counts = F.transform(firsts, lambda f, k: (F.coalesce(F.try_element_at(firsts, k + 2), end) - f).cast("bigint"))
    return (docs.withColumn("_tokens", tokenize(F.col(text_col)))
            .withColumn("_hits", F.array_sort(hits)).drop("_tokens")
            .withColumn("indices", F.array_distinct("_hits"))
            .withColumn("_firsts", F.transform("indices", lambda i: F.array_position(sorted_hits, i)))
            .withColumn("counts", counts).drop("_hits", "_firsts"))


def dense_counts(indices: Column, counts: Column, width: int) -> Column:
    """Dense array of `width` counts from sparse 1-based (indices, counts)."""
    m = F.map_from_arrays(indices, counts)
    return F.transform(F.sequence(F.lit(1), F.lit(width)) if width > 0 else F.array().cast("array<int>"),
                       lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0)).cast("bigint"))


def sparse_libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """'label i:v i:v …' with single spaces and integers written without decimals."""
    cells = F.transform(F.arrays_zip(indices.alias("i"), values.alias("v")),
                        lambda c: F.concat(c["i"].cast("string"), F.lit(":"), c["v"].cast("string")))
    return F.concat_ws(" ", label.cast("string"), cells)


def dense_libsvm_line(label: str, dense: Column) -> Column:
    """'label 1:n 2:n … V:n' with every cell, zeros included."""
    cells = F.transform(dense, lambda n, i: F.concat((i + 1).cast("string"), F.lit(":"), n.cast("string")))
    return F.concat_ws(" ", F.lit(label), cells)
