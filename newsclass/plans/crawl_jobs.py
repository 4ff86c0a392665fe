"""Jobs over stored search responses and fetched pages: the crawl, re-expressed.

The crawler's HTTP requests are replaced by two logged tables: search responses
(JSON bodies) and page downloads (HTML). These jobs pick usable responses,
unnest their hits, resolve each hit to its latest usable download, extract the
article paragraphs and write the labelled corpus, with reports on what failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.operators import crawl as CR
from newsclass.operators.numbering import with_sequence
from newsclass.plans.context import Workload
from newsclass.sources.storage import run_dir


def _hits(w: Workload) -> DataFrame:
    return CR.result_urls(CR.usable_responses(w.tables.search_responses))


def ok_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search responses with HTTP status 200, all columns unchanged."""
    return CR.ok_responses(Workload(spark, tables_dir).tables.search_responses)


def usable_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable response per term, window and page (earliest valid 200); the rest are
    written aside with their reason."""
    w = Workload(spark, tables_dir)
    responses = w.tables.search_responses
    CR.rejected_responses(responses).write.parquet(f"{run_dir(spark, 'usable_search_responses')}/rejected")
    return (CR.usable_responses(responses)
            .select("response_id", *CR.RESPONSE_KEY, "requested_at", F.size("docs").cast("int").alias("n_docs")))


def extract_result_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result URL of every usable response, numbered within its page."""
    return _hits(Workload(spark, tables_dir))


def tag_article_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit's class, Train/Test split by result page, and the crawler's file name."""
    w = Workload(spark, tables_dir)
    return CR.tag_splits(_hits(w), w.classes).select("response_id", "ordinal", "class_name", "split", "doc_name")


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log collapsed to one row per URL."""
    return CR.latest_per_url(Workload(spark, tables_dir).tables.fetched_pages)


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit with the HTML of the latest usable download of its URL (null if none)."""
    w = Workload(spark, tables_dir)
    return (CR.attach_pages(_hits(w), w.tables.fetched_pages)
            .select("response_id", "ordinal", "url", "fetch_id", "html"))


def extract_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article paragraphs (class story-content, then e2kc3sl0) of every usable page."""
    return CR.extract_paragraphs(Workload(spark, tables_dir).tables.fetched_pages)


def assemble_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One article text per usable page, as the crawler wrote its files."""
    return CR.assemble_articles(Workload(spark, tables_dir).tables.fetched_pages)


def empty_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable pages from which no article paragraph can be extracted."""
    return CR.empty_extractions(Workload(spark, tables_dir).tables.fetched_pages)


def unfetched_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit URLs without a usable download, with their hit count, terms and last status."""
    w = Workload(spark, tables_dir)
    per_url = (_hits(w).groupBy("url")
               .agg(F.count(F.lit(1)).alias("n_hits"), F.array_sort(F.collect_set("search_term")).alias("search_terms")))
    latest = CR.latest_per_url(w.tables.fetched_pages).select("url", "ok_fetch_id", "last_status")
    return (per_url.join(latest, "url", "left").where(F.col("ok_fetch_id").isNull())
            .select("url", "n_hits", "search_terms", "last_status"))


def urls_in_several_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result URLs returned under two or more search terms."""
    w = Workload(spark, tables_dir)
    return (_hits(w).groupBy("url")
            .agg(F.array_sort(F.collect_set("search_term")).alias("search_terms"), F.count(F.lit(1)).alias("n_hits"))
            .where(F.size("search_terms") >= 2))


def crawl_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term: requests, successes, invalid bodies, usable responses, hits,
    distinct hit URLs and those with a usable download."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "crawl_status_summary")
    judged = CR.judged_responses(w.tables.search_responses)
    judged.select("response_id", "search_term", "page", "status", "reason", "docs").write.parquet(f"{out}/responses")
    judged = spark.read.parquet(f"{out}/responses")
    req = (judged.groupBy("search_term")
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.count_if(F.col("status") == 200).alias("n_ok"),
                F.count_if(F.col("reason") == "invalid_body").alias("n_invalid"),
                F.count_if(F.col("reason").isNull()).alias("n_usable")))
    hits = CR.result_urls(judged.where("reason is null"))
    fetched = (CR.latest_per_url(w.tables.fetched_pages).where(F.col("ok_fetch_id").isNotNull())
               .select("url", F.lit(True).alias("_fetched")))
    per_term_url = (hits.groupBy("search_term", "url").agg(F.count(F.lit(1)).alias("_n"))
                    .join(fetched, "url", "left"))
    hit_stats = per_term_url.groupBy("search_term").agg(
        F.sum("_n").alias("n_hits"), F.count(F.lit(1)).alias("n_urls"),
        F.count_if(F.col("_fetched").isNotNull()).alias("n_urls_fetched"))
    zero = F.lit(0).cast("bigint")
    return (req.join(hit_stats, "search_term", "left")
            .select("search_term", "n_requests", "n_ok", "n_invalid",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ("n_usable", "n_hits", "n_urls", "n_urls_fetched")]))


def pages_to_request(spark: SparkSession, tables_dir: str, pages: int = 10) -> DataFrame:
    """Result pages of every searched term and window that have no usable response yet."""
    responses = Workload(spark, tables_dir).tables.search_responses
    d = CR.with_docs(responses)
    asked = d.groupBy(*CR.RESPONSE_KEY).agg(
        F.count("*").alias("n_attempts"), F.max_by("status", F.struct("requested_at", "response_id")).alias("last_status"),
        F.bool_or(F.col("reason").isNull()).alias("usable"))
    search = CR.RESPONSE_KEY[:-1]
    wanted = responses.select(*search).distinct().withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))
    return (wanted.join(asked, list(CR.RESPONSE_KEY), "left").where(~F.coalesce("usable", F.lit(False)))
            .select(*CR.RESPONSE_KEY, F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"), "last_status"))


def topic_articles(w: Workload) -> DataFrame:
    """Hits as labelled article texts: class, split, file name, fetch and text."""
    return articles_of(w, w.tables.search_responses)


def articles_of(w: Workload, responses: DataFrame) -> DataFrame:
    """The labelled article texts that `responses` lead to."""
    tagged = CR.tag_splits(CR.result_urls(CR.usable_responses(responses)), w.classes)
    return (CR.hit_articles(tagged, w.tables.fetched_pages)
            .select("response_id", "ordinal", "search_term", "page", "url", "class_name", "split", "doc_name",
                    "fetch_id", "text"))


def crawl_topic_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl: labelled article texts named and split as the crawler named them.

    Writes the articles partitioned by class_name and split, and the responses set
    aside (bad status, invalid body, repeats) with their reason.
    """
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "crawl_topic_articles")
    CR.rejected_responses(w.tables.search_responses).write.parquet(f"{out}/rejected_responses")
    articles = topic_articles(w)
    articles.write.partitionBy("class_name", "split").parquet(f"{out}/corpus")
    return (spark.read.schema(articles.schema).parquet(f"{out}/corpus")
            .select("response_id", "ordinal", "search_term", "page", "url", "class_name", "split", "doc_name",
                    "fetch_id", "text"))


def crawl_articles_as_searched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl with every page as it stood when its search was made, and whether its article has changed since.

    A crawler that reads each page right after its search sees these texts. Writes the articles partitioned by
    class_name and split."""
    w = Workload(spark, tables_dir)
    hits = CR.result_urls(CR.usable_responses(w.tables.search_responses), keep=("requested_at",))
    articles = (CR.articles_as_searched(CR.tag_splits(hits, w.classes), w.tables.fetched_pages)
                .select("response_id", "ordinal", "url", "class_name", "split", "doc_name", "fetch_id", "text", "changed"))
    out = run_dir(spark, "crawl_articles_as_searched")
    articles.write.partitionBy("class_name", "split").parquet(out)
    return spark.read.schema(articles.schema).parquet(out).select(articles.columns)


def upsert_corpus(articles: DataFrame, new_rows: DataFrame, w: Workload) -> tuple[DataFrame, DataFrame]:
    """Merge crawled articles into the corpus by source URL.

    `new_rows` has (response_id, ordinal, url, class_name, text) and a
    `requested_at`; per url the row of the latest response (then larger
    response_id, then smaller ordinal) is kept. Returns (report, new corpus).
    """
    kept = (new_rows.where(F.col("text") != "")
            .groupBy("url").agg(F.max(F.struct("requested_at", "response_id", (-F.col("ordinal")).alias("o"),
                                                "class_name", "text")).alias("k"))
            .select("url", F.col("k.class_name").alias("class_name"), F.col("k.text").alias("text")))
    carriers = (articles.where(F.col("source_url").isNotNull())
                .groupBy(F.col("source_url").alias("url")).agg(F.count(F.lit(1)).cast("int").alias("n_replaced")))
    report = (kept.join(carriers, "url", "left")
              .select("url", F.when(F.col("n_replaced").isNotNull(), "updated").otherwise("inserted").alias("action"),
                      F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"), "class_name", "text"))
    folder = F.try_element_at(F.create_map(*[F.lit(x) for kv in zip(w.classes.names, w.classes.dirs) for x in kv]),
                              F.col("class_name"))
    k = kept.select(F.col("url").alias("source_url"), folder.alias("_dir"), F.col("text").alias("_text"))
    replaced = (articles.join(k, "source_url", "inner")
                .select("doc_id", F.regexp_replace("path", "[^/]*/([^/]*)$", F.concat("_dir", F.lit("/$1"))).alias("path"),
                        F.col("_dir").alias("class_dir"), "source_url",
                        F.col("_text").alias("text"), "added_at"))
    # Articles without a source_url match nothing. In the join, a single task would get all of them.
    unchanged = (articles.where("source_url IS NOT NULL").join(k.select("source_url"), "source_url", "left_anti")
                 .unionByName(articles.where("source_url IS NULL")))
    start = (articles.agg(F.max("doc_id")).first()[0] or 0) + 1
    inserts = with_sequence(k.join(carriers.select(F.col("url").alias("source_url")), "source_url", "left_anti"),
                            ["source_url"], start, "doc_id")
    inserted = inserts.select(
        "doc_id", F.concat(F.lit("corpus/"), F.col("_dir"), F.lit("/"), F.col("doc_id").cast("string"),
                           F.lit(".txt")).alias("path"),
        F.col("_dir").alias("class_dir"), "source_url", F.col("_text").alias("text"),
        F.current_timestamp().alias("added_at"))
    corpus = unchanged.unionByName(replaced).unionByName(inserted)
    return report, corpus


def upsert_corpus_from_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly crawled articles into the labelled corpus by source URL; writes the
    rewritten corpus and returns one report row per merged URL."""
    w = Workload(spark, tables_dir)
    out = run_dir(spark, "upsert_corpus_from_crawl")
    crawled = topic_articles(w).join(
        w.tables.search_responses.select("response_id", "requested_at"), "response_id")
    crawled.write.parquet(f"{out}/crawled")
    report, corpus = upsert_corpus(w.tables.articles, spark.read.parquet(f"{out}/crawled"), w)
    corpus.write.parquet(f"{out}/corpus")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
