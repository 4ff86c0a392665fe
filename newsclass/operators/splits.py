"""Train/test splits that keep groups of rows together and classes in proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.operators.numbering import with_sequence
from newsclass.sources.storage import written


def split_groups(rows: DataFrame, test_share: float = 0.2) -> DataFrame:
    """(`doc_id`, `label`, `group_id`, `split`) for `rows` (`doc_id`, `label`, `group`, which is never null).

    `group_id` is the smallest doc_id of the group. All rows of a group are on one side, 'train' or 'test'. Groups with several labels
    are for training, as no answer is right for all their copies. Of a class's other groups, ordered by falling size,
    every so-many-th is for testing, so that test rows differ from `test_share` of the class by half its largest group at
    most (if its groups with one label are enough). The order within a size is a hash of the id: the same rows always get the same split.
    """
    rows = written(rows, "grouped-rows")
    groups = written(rows.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("size"), F.min("label").alias("first"), F.max("label").alias("last")), "groups")
    single = (groups.where("first = last").select("group", "group_id", F.col("first").alias("label"), "size", (-F.col("size")).alias("_smaller"), F.xxhash64("group_id").alias("_dealt")))
    ranked = with_sequence(single, ["label", "_smaller", "_dealt", "group_id"], 1, "_place")
    wanted = rows.groupBy("label").agg((F.count("*") * test_share).alias("_wanted"))
    rates = (ranked.groupBy("label").agg(F.min("_place").alias("_first"), F.sum("size").alias("_rows")).join(wanted, "label")
             .select("label", "_first", F.least(F.lit(1.0), F.col("_wanted") / F.col("_rows")).alias("_rate")))
    place = F.col("_place") - F.col("_first")
    tested = F.floor(F.col("_rate") * (place + 1) + 0.5) > F.floor(F.col("_rate") * place + 0.5)
    test = ranked.join(rates, "label").where(tested).select("group", F.lit("test").alias("split"))
    sides = groups.select("group", "group_id").join(test, "group", "left")
    return rows.join(sides, "group").select("doc_id", "label", "group_id", F.coalesce("split", F.lit("train")).alias("split"))
