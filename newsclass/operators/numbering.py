"""Gap-free sequential ids without funnelling rows through one task.

Rows are range-partitioned and sorted by the ordering columns; within a
partition, `monotonically_increasing_id` minus the partition's base is the row's
position. The rows are written with partition and position first: a second run of the
partitioning could draw other borders. Per-partition row counts (one row per
partition) then give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.sources.storage import run_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition id << 33 | row number


def with_sequence(df: DataFrame, order: list[str], start: int, col: str = "seq") -> DataFrame:
    """Add `col` = start, start + 1, … in the order of `order` (ties in any order)."""
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)))
    out = run_dir(df.sparkSession, "sequence")
    ordered.write.parquet(out)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(out)
    counts = ordered.groupBy("_pid").count().collect()
    offsets, total = {}, 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = total
        total += r["count"]
    if not offsets:
        return df.withColumn(col, F.lit(None).cast("bigint"))
    offset = F.try_element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]), F.col("_pid"))
    return (ordered.withColumn(col, (F.lit(start) + offset + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local"))
