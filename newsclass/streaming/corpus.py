"""The corpus's term counts and top terms, kept up to date while articles arrive.

A newer version of a page takes the place of the older one. State by page remembers the version that counts, so each arrival
becomes signed texts: the new version adds its terms, the old one takes its own away. Sums of signed counts don't depend on the order of
arrival. Each batch writes all counts anew, as version N from version N - 1, so a batch that is repeated after
a failure replaces its own version and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsclass.operators import vocabulary as V
from newsclass.plans.context import Workload
from newsclass.plans.text_jobs import term_counts
from newsclass.sources.storage import latest_version
from newsclass.streaming.incoming import job_dir, run_to_end, stream_table

VERSION = "added_us long, doc_id long, label int, text string"
COUNTS = "label int, term string, n long"


def replaced_versions(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Signed texts of one page: +1 for the latest version if it is new, -1 for the one that counted before.
    Versions without a class are kept in the state, but have no text to count."""
    before = latest = state.get if state.exists else None
    for batch in batches:
        for row in batch[["added_us", "doc_id", "label", "text"]].astype(object).itertuples(index=False, name=None):
            if latest is None or row[:2] > tuple(latest[:2]):
                latest = (row[0], row[1], None if pd.isna(row[2]) else int(row[2]), row[3])
    if latest is not before:
        state.update(latest)
        changes = [(v[2], v[3], sign) for v, sign in ((latest, 1), (before, -1)) if v is not None and v[2] is not None and v[3] is not None]
        yield pd.DataFrame(changes, columns=["label", "text", "sign"]).astype({"label": "int32", "sign": "int32"})


def signed_texts(articles: DataFrame, w: Workload) -> DataFrame:
    """(`label`, `text`, `sign`) of a stream of articles. Articles without a page of their own count once each."""
    docs = articles.select("doc_id", "source_url", F.unix_micros("added_at").alias("added_us"), w.classes.label_of_folder(F.col("class_dir")).alias("label"), "text")
    alone = docs.where("source_url is null and label is not null").select("label", "text", F.lit(1).alias("sign"))
    pages = (docs.where("source_url is not null").groupBy("source_url")
             .applyInPandasWithState(replaced_versions, "label int, text string, sign int", VERSION, "update", GroupStateTimeout.NoTimeout))
    return alone.unionByName(pages)


def counts_stream(articles: DataFrame, w: Workload, base: str):
    """Start a query that keeps the counts of all classes' content terms under `base`."""
    spark = articles.sparkSession
    if latest_version(spark, f"{base}/counts", "batch") is None:
        spark.createDataFrame([], COUNTS).write.mode("overwrite").parquet(f"{base}/counts/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        change = term_counts(w, batch, ("label", "sign")).select("label", "term", (F.col("n") * F.col("sign")).alias("n"))
        before = session.read.schema(COUNTS).parquet(f"{base}/counts/batch={batch_id - 1}")
        (before.unionByName(change).groupBy("label", "term").agg(F.sum("n").alias("n")).where("n <> 0")
         .write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}"))

    return (signed_texts(articles, w).writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    """(`label`, `term`, `n`) as of the last complete batch under `base`."""
    return spark.read.schema(COUNTS).parquet(f"{base}/counts/batch={latest_version(spark, f'{base}/counts', 'batch')}")


def stream_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's 40 top terms over the articles of two crawls that arrive as streams; of a page's versions the latest counts."""
    w = Workload(spark, tables_dir)
    base = job_dir(spark, "stream_top_terms", tables_dir)
    both = stream_table(spark, tables_dir, "articles").unionByName(stream_table(spark, tables_dir, "recrawled_articles"))
    run_to_end(counts_stream(both, w, base))
    top = V.top_terms_per_class(current_counts(spark, base))
    return top.select("label", w.classes.name_of(F.col("label")).alias("class_name"), "rank", "term", "n")
