"""Term counts kept up to date: any order of arrival, in any batches and with restarts, gives the full recount."""

import datetime as dt
import random

import pytest

from newsclass.plans.context import Workload
from newsclass.plans.text_jobs import class_term_counts_frame
from newsclass.sources.tables import SCHEMAS
from newsclass.streaming import corpus
from tests.compare import rows_of_spark

WORDS = "market price team coach party election phone chip".split()


def made_up_articles(seed: int, n: int = 60) -> list[tuple]:
    """Versions of a few pages, also under other classes, without text or without a class; and articles without a page."""
    rng, start = random.Random(seed), dt.datetime(2026, 1, 1)
    return [(i, f"corpus/{i}.txt", rng.choice(["Business", "tech ", "Sports", "misc"]), rng.choice(["u1", "u2", "u3", "", None]),
             rng.choice([None, "", " ".join(rng.choices(WORDS, k=12))]), start + dt.timedelta(hours=rng.randrange(20))) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_equal_a_recount_in_any_order(spark, data_root, tmp_path, seed):
    rows = made_up_articles(seed)
    latest = {r[3]: r for r in sorted(rows, key=lambda r: (r[5], r[0])) if r[3] is not None}
    counting = [r for r in rows if r[3] is None or latest[r[3]] is r]
    w = Workload(spark, f"{data_root}/sf0.001")
    want = rows_of_spark(class_term_counts_frame(w, spark.createDataFrame(counting, SCHEMAS["articles"])))
    random.Random(seed).shuffle(rows)
    arrived, base = str(tmp_path / "articles"), str(tmp_path / "job")
    for cut in (rows[:10], rows[10:11], rows[11:]):  # each call goes on where the one before stopped
        spark.createDataFrame(cut, SCHEMAS["articles"]).repartition(3).write.mode("append").parquet(arrived)
        stream = spark.readStream.schema(SCHEMAS["articles"]).option("maxFilesPerTrigger", 2).parquet(arrived)
        corpus.run_to_end(corpus.counts_stream(stream, w, base))
    assert rows_of_spark(corpus.current_counts(spark, base)) == want


def test_a_stream_without_articles_has_no_counts(spark, data_root, tmp_path):
    spark.createDataFrame([], SCHEMAS["articles"]).write.parquet(str(tmp_path / "none"))
    corpus.run_to_end(corpus.counts_stream(spark.readStream.schema(SCHEMAS["articles"]).parquet(str(tmp_path / "none")), Workload(spark, f"{data_root}/sf0.001"), str(tmp_path / "job")))
    assert corpus.current_counts(spark, str(tmp_path / "job")).count() == 0
