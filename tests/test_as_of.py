"""The as-of join against a comparison of every row with every event, and the crawl that uses it."""

import random

import pytest
from pyspark.sql import functions as F

from newsclass.operators.as_of import with_latest_event
from newsclass.plans import crawl_jobs
from newsclass.plans.crawl_reference_sql import PAGES_AS_SEARCHED_SQL
from tests.compare import canon, diff, duckdb_views, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_latest_events_equal_brute_force(spark, monkeypatch, partitions):
    rng = random.Random(partitions)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", "c", "", None])
    time = lambda: rng.choice([*range(60), None])
    events = [(key(), time(), rng.choice([*range(500), None])) for _ in range(900)]
    events += events[:50]
    rows = [(i, key(), time()) for i in range(600)] + [(7, "hot", 3)] * 5
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_latest_event(spark.createDataFrame(rows, "id int, k string, t int"), spark.createDataFrame(events, "k string, t int, e int"), "k", "t", "e")
        got = sorted(map(tuple, got.select("id", "k", "t", "e").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = [(i, k, t, max(((u, e) for j, u, e in events if j == k and u is not None and e is not None and u <= t), default=(0, None))[1] if k is not None and t is not None else None)
            for i, k, t in rows]
    assert got == sorted(want, key=str)


def test_no_rows_or_no_events(spark):
    rows, events = spark.createDataFrame([(1, "a", 5)], "id int, k string, t int"), spark.createDataFrame([("a", 5, 9)], "k string, t int, e int")
    assert with_latest_event(rows, events.limit(0), "k", "t", "e").collect() == [(1, "a", 5, None)]
    assert with_latest_event(rows.limit(0), events, "k", "t", "e").collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_as_their_pages_stood(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    found = crawl_jobs.crawl_articles_as_searched(spark, tables_dir).cache()
    columns = ["response_id", "ordinal", "url", "fetch_id"]
    expected, actual = rows_of_duckdb(duckdb_views(tables_dir), PAGES_AS_SEARCHED_SQL, columns), rows_of_spark(found, columns)
    assert actual == expected, diff(actual, expected)

    texts = {r["fetch_id"]: r["text"] for r in crawl_jobs.assemble_articles(spark, tables_dir).collect()}
    latest = {(r["response_id"], r["ordinal"]): r for r in crawl_jobs.crawl_topic_articles(spark, tables_dir).collect()}
    rows = found.collect()
    assert len(rows) == len(latest) and any(r["changed"] for r in rows) and any(r["changed"] is False for r in rows)
    for r in rows:
        now = latest[r["response_id"], r["ordinal"]]
        assert r["text"] == texts.get(r["fetch_id"], "") and all(canon(r[c]) == canon(now[c]) for c in ("class_name", "split", "doc_name", "url"))
        assert r["changed"] == (None if r["fetch_id"] is None else r["text"] != now["text"])


def test_later_downloads_change_no_text(spark, data_root, tmp_path):
    tables_dir, later = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("topics", "search_responses", "fetched_pages"):
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        if name == "fetched_pages":  # a download of every page after all searches, made up for the test
            df = df.unionByName(df.select((F.col("fetch_id") + 10**9).alias("fetch_id"), "url", F.expr("timestamp '2030-01-01'").alias("fetched_at"), F.lit(200).alias("status"), F.lit("<p class='story-content'>new").alias("html")))
        df.write.parquet(f"{later}/{name}.parquet")
    columns = ["response_id", "ordinal", "fetch_id", "text"]
    assert rows_of_spark(crawl_jobs.crawl_articles_as_searched(spark, tables_dir), columns) == rows_of_spark(crawl_jobs.crawl_articles_as_searched(spark, later), columns)
