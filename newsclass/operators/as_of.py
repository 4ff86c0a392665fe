"""As-of join: the latest event of the same key that isn't later than each row.

Rows and events are put into one order, by key and time, and every row takes the event before it. The order is cut into
ranges of even size wherever they fall, so a key with a large share of all events is spread over many tasks. Where a key
goes on in a later range, that range gets the last event of the ranges before: one small row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsclass.sources.storage import run_dir


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, time: str, event: str) -> DataFrame:
    """`rows` with the column `event` of `events` (`key`, `time`, `event`) that is the latest for their key and time.

    An event at the same moment counts. Of several at one moment the largest `event` counts; repeated events don't matter. It is null where
    there is none, and for a null key or time. `rows` must not have the column `event` yet."""
    columns = rows.columns
    both = (events.select(key, time, event).where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(event).isNotNull())
            .withColumn("_row", F.lit(None).cast(rows.select(F.struct(*columns).alias("r")).schema["r"].dataType))
            .unionByName(rows.select(key, time, F.lit(None).cast(events.schema[event].dataType).alias(event), F.struct(*columns).alias("_row"))))
    order = [F.col(key), F.col(time), F.col("_row").isNotNull(), F.col(event), F.xxhash64("_row")]
    path = run_dir(rows.sparkSession, "as-of")
    both.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)  # a second run could cut elsewhere
    ranged = rows.sparkSession.read.parquet(path)

    inside = Window.partitionBy("_range", key).orderBy(time, F.col("_row").isNotNull(), event).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as ranges, at most
    carried = (ranged.groupBy(key, "_range").agg(F.max(F.when(F.col(event).isNotNull(), F.struct(time, event))).alias("_last"))
               .select(key, "_range", F.max("_last").over(before)[event].alias("_carried")).where("_carried is not null"))
    found = (ranged.withColumn("_found", F.last(event, ignorenulls=True).over(inside)).where("_row is not null")
             .select("_range", F.col(key), "_row", "_found").join(carried, [key, "_range"], "left"))
    known = F.col(f"_row.{key}").isNotNull() & F.col(f"_row.{time}").isNotNull()
    return found.select("_row.*", F.when(known, F.coalesce("_found", "_carried")).alias(event))
