"""Connected components, and comparing the members of buckets without emitting all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsclass.llm.work import written

BLOCK_ROWS = 4096


def connected_components(links: DataFrame) -> DataFrame:
    """(`node`, `root`) for every node of `links` (columns `a` and `b`, any order, repeats allowed).

    Nodes with equal `root` are connected; which node stands for the group is arbitrary.
    Each round folds every node into the neighbour with the smallest random rank, which
    shrinks the remaining graph by a constant factor, so long chains take a logarithmic
    number of rounds. A round pre-aggregates the neighbours of a hub before it shuffles
    them, and its tables are written, so that lost executors cost one round at most.
    """
    edges = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("root", F.col("node"))
    rounds = 0
    while not edges.isEmpty():
        rank = lambda c, seed=rounds: F.struct(F.xxhash64(F.lit(seed), c).alias("rank"), c.alias("id"))
        both = edges.union(edges.select("b", "a"))
        step = written(both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("m"))
                       .select(F.col("a").alias("old"), F.least("m", rank(F.col("a")))["id"].alias("new")), "fold")
        labels = (labels.join(step, F.col("root") == F.col("old"), "left")
                  .select("node", F.coalesce("new", "root").alias("root")))
        one, two = (step.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab")
        edges = written(edges.join(one, "a").join(two, "b").where("new_a <> new_b")
                        .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                        .distinct(), "links")
        rounds += 1
    return labels


def in_blocks(rows: DataFrame, bucket: str, member: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`rows` dealt out so that any two rows of a bucket meet in one small group.

    Adds `lo`, `hi` and `part`. A bucket of up to `block_rows` rows is one group (0, 0). A
    larger one is split into parts by a hash of `member`, and each pair of parts (lo, hi)
    forms a group, so no task ever holds a whole hot bucket. Groups come whole and in order
    within a partition. In a group with lo < hi only rows of different `part` need comparing.
    """
    large = written(rows.groupBy(bucket).count().where(F.col("count") > block_rows)
                    .select(F.col(bucket).alias("large"), F.ceil(F.col("count") * 2 / block_rows).cast("int").alias("parts")),
                    "large-buckets")
    n = F.coalesce("parts", F.lit(1))
    dealt = (rows.join(large, F.col(bucket) == F.col("large"), "left")
             .withColumn("part", F.pmod(F.xxhash64(member), n).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
             .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
             .drop("large", "parts", "other"))
    return dealt.repartition(bucket, "lo", "hi").sortWithinPartitions(bucket, "lo", "hi", "part")


def forest(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest row reachable from each of `n` rows over the pairs (a, b), starting from `labels`."""
    labels = np.arange(n) if labels is None else labels
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
