"""Noun lemmatiser as Spark expressions.

A token's candidates are the token itself plus either its entries in the
exception table (irregular forms, and identity rows that protect a word) or,
when it has none, the results of the regular plural rules below, each applied
once. Candidates found in the noun lexicon are kept; the lemma is the shortest
kept candidate, ties going to the token, then to exception lemmas in code-point
order, then to the rules in the order listed. With no candidate kept the token
is its own lemma.

Only tokens that a rule or an exception leads to the lexicon can change, about ten for
each of its entries. Their lemmas are worked out once, with joins, and written as a table
of changed tokens. Lemmatising is then a left join with that table, for batches and streams
alike, and whatever the size of the lexicon: Spark broadcasts the table if it is small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.sql_text import sql_in
from newsclass.sources.storage import run_dir

# Regular plural rules, in priority order: (suffix, replacement).
PLURAL_RULES: list[tuple[str, str]] = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def _candidate(value: Column, order: Column | int) -> Column:
    """A candidate ordered by (length, order): array_min picks the winner."""
    order_col = F.lit(order) if isinstance(order, int) else order
    return F.struct(F.length(value).alias("len"), order_col.cast("int").alias("ord"), value.alias("cand"))


def _rule_candidates(token: Column) -> Column:
    """The token and the results of the plural rules that apply to it."""
    rules = [
        F.when(token.endswith(suffix),
               _candidate(F.concat(token.substr(F.lit(1), F.length(token) - len(suffix)), F.lit(repl)), i + 1))
        for i, (suffix, repl) in enumerate(PLURAL_RULES)
    ]
    return F.filter(F.array(_candidate(token, 0), *rules), lambda c: c.isNotNull())


def _exception_candidates(token: Column, lemmas: Column) -> Column:
    """The token and its exception lemmas (already sorted by code point)."""
    return F.concat(F.array(_candidate(token, 0)),
                    F.transform(lemmas, lambda v, i: _candidate(v, i + 1)))


class Lemmatizer:
    """Lemmatiser over `noun_lexicon(lemma)` and `noun_exceptions(token, lemma)`."""

    def __init__(self, lexicon: DataFrame, exceptions: DataFrame):
        self.lexicon = lexicon.select("lemma").where(F.col("lemma").isNotNull()).distinct()
        self.exceptions = (exceptions.select("token", "lemma")
                           .where(F.col("token").isNotNull() & F.col("lemma").isNotNull()).distinct())

    @classmethod
    def from_lists(cls, spark: SparkSession, lexicon: list[str], exceptions: list[tuple[str, str]]) -> "Lemmatizer":
        return cls(spark.createDataFrame([(x,) for x in lexicon], "lemma string"),
                   spark.createDataFrame(exceptions, "token string, lemma string"))

    @cached_property
    def changed(self) -> DataFrame:
        """(token, lemma) of every token whose lemma is another word."""
        lemma = F.col("lemma")
        inflected = F.array(*[
            F.when(lemma.endswith(repl), F.concat(lemma.substr(F.lit(1), F.length(lemma) - len(repl)), F.lit(suffix)))
            for suffix, repl in PLURAL_RULES])
        tokens = (self.lexicon.select(F.explode(inflected).alias("token")).where(F.col("token").isNotNull())
                  .union(self.exceptions.select("token")).distinct())
        lemmas = (self.exceptions.groupBy("token").agg(F.array_sort(F.collect_set("lemma")).alias("exc")))
        cands = tokens.join(lemmas, "token", "left").select(
            "token",
            F.explode(F.when(F.col("exc").isNotNull(), _exception_candidates(F.col("token"), F.col("exc")))
                      .otherwise(_rule_candidates(F.col("token")))).alias("c"))
        kept = cands.join(self.lexicon, F.col("c.cand") == F.col("lemma"), "left_semi")
        best = kept.groupBy("token").agg(F.min("c").alias("best")).select("token", F.col("best.cand").alias("lemma"))
        spark, out = self.lexicon.sparkSession, run_dir(self.lexicon.sparkSession, "lemmas")
        best.where(F.col("lemma") != F.col("token")).write.parquet(out)
        return spark.read.schema("token string, lemma string").parquet(out)

    def with_lemma(self, df: DataFrame, token_col: str = "token", lemma_col: str = "lemma") -> DataFrame:
        """Add the lemma of `token_col` to every row of `df`."""
        changed = self.changed.select(F.col("token").alias(token_col), F.col("lemma").alias("_lemma_to"))
        return (df.join(changed, token_col, "left")
                .select(*df.columns, F.coalesce(F.col("_lemma_to"), F.col(token_col)).alias(lemma_col)))

    def lemma_table(self, tokens: DataFrame, token_col: str = "token") -> DataFrame:
        """(token, lemma) for the distinct non-null tokens of a DataFrame."""
        return self.with_lemma(tokens.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct())

    def forms_of(self, terms: list[str]) -> dict[str, str]:
        """Every token whose lemma is one of `terms`, with that lemma."""
        if not terms:
            return {}
        rows = self.changed.where(F.expr(f"{sql_in('token', terms)} OR {sql_in('lemma', terms)}")).collect()
        changed, wanted = {r["token"]: r["lemma"] for r in rows}, set(terms)
        return {t: t for t in terms if t not in changed} | {t: lemma for t, lemma in changed.items() if lemma in wanted}
