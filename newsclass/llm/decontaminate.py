"""Benchmark items inside training documents, by MinHash containment.

A test item is a few dozen words, a document may have thousands, so their likeness as wholes says
nothing. What counts is the share of the item's five-word shingles that the document contains.
Shorter items have one shingle, their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsclass.llm.work import written

WORDS = 5
CONTAINMENT = 0.8
#: Search keys up to which a copy of them goes to every task: 24 bytes each, 24 MB at most.
BROADCAST_KEYS = 1_000_000


#: Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"


def words_of(text: Column) -> Column:
    """Runs of letters and digits in small case, so marks and line breaks don't matter.
    In scripts without spaces, each character is a word."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), "")


def runs(tokens: Column, words: int) -> Column:
    """Hashes of all runs of `words` tokens; none if there are fewer."""
    starts = F.when(F.size(tokens) >= words, F.sequence(F.lit(0), F.size(tokens) - words)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(tokens[i + k] for k in range(words))))


def shingles(text: Column, lengths: Sequence[int] = (WORDS,)) -> Column:
    """Hashes of all runs of so many words, for each of `lengths`; none for null and shorter texts."""
    of = lambda t: F.concat(*(runs(t, n) for n in lengths))
    return F.transform(F.array(words_of(text)), of)[0]  # binds the words once


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(`item_id`, `version`, `short`, `n`, `hash`, `probe`): every distinct shingle of every item, its MinHash keys marked.
    Each text of an id is an item of its own; `version` is its digest. `short` holds the words of
    items that are shorter than a shingle and is null for others.

    Items are partitioned by size, in powers of two. A document that contains an item's share
    `containment` lacks at most the rest of its n shingles, so of any n - ceil(containment n) + 1
    shingles it has one. Each size class takes so many smallest hashes for its largest n: no contained item is missed.
    Shingles that many items share come last, so that a common phrase doesn't lead each document to all of them.
    """
    tokens, size = F.col("tokens"), F.size("tokens")
    whole = F.coalesce(*(F.when(size >= n, runs(tokens, n)) for n in range(WORDS, 0, -1)))
    hashed = (items.where("text is not null").select("item_id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("tokens")).where(size > 0)
              .select("item_id", "version", F.when(size < WORDS, tokens).alias("short"), F.array_distinct(whole).alias("h")))
    n = F.size("h")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    keys = F.least(n, largest - F.ceil(largest * containment - 1e-9) + 1)
    each = written(hashed.select("item_id", "version", "short", n.alias("n"), keys.alias("keys"), F.explode("h").alias("hash")).distinct(), "item-shingles")
    shared = each.groupBy("hash").agg(F.count("*").alias("shared_by")).where("shared_by > 1")
    order = Window.partitionBy("item_id", "version").orderBy(F.coalesce("shared_by", F.lit(1)), "hash")
    return each.join(shared, "hash", "left").select("item_id", "version", "short", "n", "hash", (F.row_number().over(order) <= F.col("keys")).alias("probe"))


def contained_items(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(`doc_id`, `item_id`, `n_shingles`, `n_shared`, `containment`) for every item that a document contains.

    An item is contained if the document has at least `containment` of its distinct five-word
    shingles, anywhere. An item under five words is contained if all its words follow each other
    in the document; it counts as one shingle. Null ids and texts and texts without words match nothing; repeated rows count once. If an id has several texts, each is searched by
    itself and the figures are those of the one contained most. Other columns are ignored.
    """
    items = written(sketches(benchmark.select("item_id", "text").where("item_id is not null").distinct(), containment), "sketches")
    docs = documents.select("doc_id", "text").where("doc_id is not null and text is not null").withColumn("digest", F.xxhash64("text"))

    short = items.where("short is not null")
    lengths = [WORDS, *sorted(r[0] for r in short.select(F.size("short")).distinct().collect())]

    probes = items.where("probe").select("hash", "item_id", "version").distinct()
    if probes.count() <= BROADCAST_KEYS:
        probes = F.broadcast(probes)
    candidates = written(docs.select("doc_id", "digest", F.explode(shingles(F.col("text"), lengths)).alias("hash")).join(probes, "hash")
                         .select("doc_id", "digest", "item_id", "version").distinct(), "candidates")

    wanted = candidates.join(items.where("short is null").select("item_id", "version", "n", "hash"), ["item_id", "version"])
    suspects = docs.join(candidates.select("doc_id", "digest").distinct(), ["doc_id", "digest"], "left_semi")
    found = (suspects.select("doc_id", "digest", F.explode(F.array_distinct(shingles(F.col("text")))).alias("hash"))
             .join(wanted, ["doc_id", "digest", "hash"])  # only shingles of the document's own candidates
             .groupBy("doc_id", "digest", "item_id", "version").agg(F.first("n").alias("n_shingles"), F.countDistinct("hash").alias("n_shared")))
    if len(lengths) > 1:  # one hash isn't proof: compare the words
        line = lambda tokens: F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
        pairs = candidates.join(short.select("item_id", "version", line(F.col("short")).alias("words")), ["item_id", "version"])
        exact = (docs.select("doc_id", "digest", line(words_of(F.col("text"))).alias("all_words")).join(pairs, ["doc_id", "digest"])
                 .where(F.contains("all_words", "words")))
        found = found.unionByName(exact.select("doc_id", "digest", "item_id", "version", F.lit(1).alias("n_shingles"), F.lit(1).cast("long").alias("n_shared")))
    return (found.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= containment - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "n_shared", "n_shingles")).alias("most"))
            .select("doc_id", "item_id", "most.n_shingles", "most.n_shared", "most.containment"))
