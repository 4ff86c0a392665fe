"""Shards of nearly equal size, through a fixed number of virtual slots.

A record's slot depends on its id alone and never changes. A small versioned table says which
shard holds each slot. When sizes drift, a new version moves few slots and so few records.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.sources.storage import latest_version

SLOTS = 8192
SlotMap = list[int]


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of an id; all null ids share one."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def rebalanced(slot_map: SlotMap, sizes: dict[int, int], shards: int) -> SlotMap:
    """The next version of `slot_map`: `sizes` (bytes by slot) nearly equal over `shards`.

    A slot above the mean size gets a shard for itself. Each other shard keeps its largest slots up to the mean size. The others go, largest first, to
    the shard with the least. Slots of shards that are gone move too; empty slots stay where they can.
    """
    held = defaultdict(list)
    for slot, shard in enumerate(slot_map):
        held[shard].append(slot)
    mean = sum(sizes.values()) / shards
    new, load, free = list(slot_map), [0] * shards, []
    large = sorted((s for s, size in sizes.items() if size > mean), key=lambda s: (-sizes[s], s))  # fewer than there are shards
    for slot in large:
        at = slot_map[slot]
        new[slot] = at if at < shards and not load[at] else load.index(0)
        load[new[slot]] = sizes[slot]
    for shard, slots in held.items():
        for slot in sorted(set(slots) - set(large), key=lambda s: (-sizes.get(s, 0), s)):
            size = sizes.get(slot, 0)
            if shard < shards and load[shard] + size <= mean:
                load[shard] += size
            else:
                free.append(slot)
    least = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(least)
    for slot in sorted(free, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(least)
        new[slot] = shard
        heapq.heappush(least, (size + sizes.get(slot, 0), shard))
    return new


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str, version: int) -> DataFrame:
    """Write one version of a slot map as a table below `folder`, and read it back.
    An existing version is never overwritten."""
    shard = F.split(F.lit(",".join(map(str, slot_map))), ",")[F.col("id").cast("int")].cast("int")
    path = f"{folder}/version={version:06d}"
    spark.range(0, len(slot_map), numPartitions=1).select(F.col("id").cast("int").alias("virtual_slot"), shard.alias("shard")).write.parquet(path)
    return spark.read.parquet(path)


def load_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    """One version of a slot map; it has one small row for each slot."""
    return [r["shard"] for r in spark.read.parquet(f"{folder}/version={version:06d}").orderBy("virtual_slot").collect()]


def shard(records: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """`records` with `virtual_slot`, `shard` and `slot`, the place in the shard, gapless from 0.

    `records` has `doc_id`, `size` in bytes and other columns, which are kept; it is read twice, so
    pass a written table. The latest version of the map in `folder` is rebalanced by the bytes in each slot and saved as the next one, so
    few records move when data or shards are added. Without a map, version 0 deals slots out in turn. Only slots' totals, `slots` rows, reach the driver. Rows that repeat an id share its slot.
    """
    spark = records.sparkSession
    placed = records.withColumn("virtual_slot", slot_of(F.col("doc_id"), slots))
    totals = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    version = latest_version(spark, folder, "version")
    if version is None:
        version = 0
        save_map(spark, [s % shards for s in range(slots)], folder, version)
    current = rebalanced(load_map(spark, folder, version), {r["virtual_slot"]: r["bytes"] for r in totals}, shards)
    table = save_map(spark, current, folder, version + 1)

    rows, begin, filled = {r["virtual_slot"]: r["rows"] for r in totals}, [], [0] * shards
    for slot, to in enumerate(current):
        begin.append(filled[to])
        filled[to] += rows.get(slot, 0)
    starts = F.split(F.lit(",".join(map(str, begin))), ",")[F.col("virtual_slot")].cast("long")
    ordered = "row_number() over (partition by virtual_slot order by doc_id, size) - 1"
    return (placed.withColumn("place", F.expr(ordered)).join(F.broadcast(table.withColumn("begin", starts)), "virtual_slot")
            .withColumn("slot", F.col("begin") + F.col("place")).drop("begin", "place"))
