"""A training mix of several sources with given weights, by systematic sampling.

Every source has a target in words. Its documents stand in a row, each with the same expected number of copies,
and the expected copies are summed along the row. With a random offset added, a document is taken once for every
whole number that the sum crosses at it. All steps are SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsclass.llm.work import written
from newsclass.operators.numbering import with_sequence

BLANK = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null. Each word becomes one letter, so that no array of words is made."""
    marked = F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" x")), f"[{BLANK}]*[^{BLANK}]+[{BLANK}]*", "x")
    return (F.length(marked) - 1).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """`sources` (`source`, `source_size`) with `target`: parts of `share` times all sizes, in proportion to the weights.

    Sources take the weights in turn, by name, null last. A target stops at `most` times the source's size; what is
    left over goes to the other sources by weight, until none is above. That is the same as one level of words for each
    unit of weight, which is raised until the targets add up. Only sums over all sources reach the driver."""
    ranked = with_sequence(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], 0, "turn").drop("unnamed")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    weighed = written(ranked.withColumn("weight", weight).drop("turn"), "weighed-sources")
    highest, level, stopped = F.col("source_size") * float(most), 0.0, -1
    while True:
        full = F.col("weight") * level > highest if stopped >= 0 else F.lit(False)
        r = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, highest)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
                        F.count(F.when(full, 1)).alias("n")).first()
        if r["n"] == stopped or not r["open"]:
            return weighed.withColumn("target", F.least(highest, F.col("weight") * level)).drop("weight")
        level, stopped = (share * r["all"] - (r["full"] or 0)) / r["open"], r["n"]


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, offsets: int = 16, seed: int = 1) -> DataFrame:
    """(`doc_id`, `source`, `size`, `source_size`, `target`, `copies`) for every row of `documents` (`doc_id`, `text`, `source`).

    Sizes are words. `copies` says how often the mix takes the document: the expected number of its source, rounded up or
    down, so never more than `most` rounded up. Documents stand in the row by falling size, then by a hash of their id, so the
    mix misses a target by less than the source's largest document; of `offsets` random offsets the one that comes nearest
    is added. Results depend on the rows and `seed` only. Null and empty texts have size 0. A null source is a source like
    any other; repeated rows count each.
    """
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    row = with_sequence(sized.select("*", (-F.col("size")).alias("smaller"), F.xxhash64("doc_id").alias("dealt")), ["source", "smaller", "dealt", "doc_id"], 1, "place")
    sources = row.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    planned = targets(sources, weights, share, most).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    def random(k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(1 << 53)) / float(1 << 53)

    def taken(offset: Column) -> Column:
        before = F.col("place") - F.col("first")
        crossed = F.floor(F.col("rate") * (before + 1) + offset) - F.floor(F.col("rate") * before + offset)
        return F.least(crossed, F.ceil("rate"))

    def placed(sources: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "name")
        return row.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    missed = placed(planned).groupBy("source").agg(*(F.abs(F.sum(F.col("size") * taken(random(k))) - F.first("target")).alias(f"missed{k}") for k in range(offsets)))
    nearest = F.array_min(F.array(*(F.struct(F.col(f"missed{k}").alias("missed"), random(k).alias("offset")) for k in range(offsets))))["offset"]
    chosen = missed.select(F.col("source").alias("name"), nearest.alias("offset"))
    ready = written(planned.join(chosen, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "planned-sources")
    return placed(ready).select("doc_id", "source", "size", "source_size", "target", taken(F.col("offset")).cast("int").alias("copies"))


def mixed(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The mix itself: each row of `documents` as often as `copies` (`doc_id`, `copies`) says. Ids must be unique."""
    taken = copies.where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return documents.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(documents.columns)
