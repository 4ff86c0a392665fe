"""Top terms of any range of days, without reading the texts again.

Arriving articles leave one small sketch of their terms for each class and day. The sketches are kept as a table; those of
a month, a week or any other range are merged when they are asked for. A day that gets more articles later
gets another sketch, which is merged like the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.ordering import utc_date
from newsclass.operators import corpus as C
from newsclass.operators.heavy_hitters import COUNTERS, term_sketches, top_terms_of_sketches
from newsclass.operators.vocabulary import TOP_K
from newsclass.plans.context import Workload
from newsclass.sources.storage import complete_batches
from newsclass.streaming.incoming import job_dir, run_to_end, stream_table

SKETCHES = "label int, day date, sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"


def sketch_stream(articles: DataFrame, w: Workload, base: str, counters: int = COUNTERS):
    """Start a query that adds the sketches of new articles to those under `base`.

    Each attempt at a batch writes a folder of its own, and one complete attempt counts. So a batch that is repeated after a
    failure counts once. Articles without a class or a content term leave no sketch."""
    docs = articles.select("doc_id", w.classes.label_of_folder(F.col("class_dir")).alias("label"), utc_date(F.col("added_at")).alias("day"), "text")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        occurrences = C.token_occurrences(batch.where("label is not null"), w.lemmatizer, keep=("label", "day")).drop("token")
        (term_sketches(C.content_terms(occurrences, w.stop_words), ("label", "day"), counters)
         .write.parquet(f"{base}/sketches/batch={batch_id}/attempt={uuid.uuid4().hex}"))

    return docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def stored_sketches(spark: SparkSession, base: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """(`label`, `day`, `sketch`) of the days from `first` to `last`, both included; without them of all days."""
    batches = complete_batches(spark, f"{base}/sketches")
    found = spark.read.schema(SKETCHES).parquet(*batches) if batches else spark.createDataFrame([], SKETCHES)
    if first:
        found = found.where(F.col("day") >= F.lit(first))
    return found.where(F.col("day") <= F.lit(last)) if last else found


def top_terms_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's 40 top terms in every month (UTC) of both crawls, estimated from the sketches of its days.

    An estimate is off by at most 0.001 of the class's terms in that month, and exact where up to 10,000 of these are different."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "top_terms_by_month", tables_dir)
    both = stream_table(spark, tables_dir, "articles").unionByName(stream_table(spark, tables_dir, "recrawled_articles"))
    run_to_end(sketch_stream(both, w, base))
    monthly = stored_sketches(spark, base).withColumn("month", F.trunc("day", "month"))
    top = top_terms_of_sketches(monthly, TOP_K, ("month", "label"))
    return top.select("month", "label", w.classes.name_of(F.col("label")).alias("class_name"), "rank", "term", "n_est")
