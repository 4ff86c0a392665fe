"""Crawl operators: search responses → result URLs → fetched pages → article texts.

Scale notes. Response bodies are parsed once into a Variant. Pages are
processed row by row (paragraphs are extracted and assembled inside the row),
so the large HTML column is never shuffled; de-duplication of repeated fetches
happens on the extracted rows. Per-URL summaries are algebraic hash aggregates
(count, max of a packed time-and-id key), whose partial aggregation collapses a
URL fetched millions of times to one row per map task before the shuffle. Hits find their
page by joining on the chosen fetch_id, so only the needed pages' texts move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsclass.functions.html import paragraphs
from newsclass.functions.ordering import key_id, key_time, time_id_key
from newsclass.operators.as_of import with_latest_event
from newsclass.operators.classes import Classes
from newsclass.operators.corpus import keep_where
from newsclass.sources.storage import written
from newsclass.sources.tables import spread_small

SELECTORS = ("story-content", "e2kc3sl0")
TRAIN_PAGES = 8


# ---- search responses ---------------------------------------------------------------

def with_docs(responses: DataFrame) -> DataFrame:
    """Add `docs` (array<variant>, null for an invalid body) and `reason` (why a row is
    not usable by itself: 'status' or 'invalid_body'; null otherwise). Only bodies of
    status-200 responses are parsed. Repeated keys are valid JSON; the last one counts.

    The parser stops at the end of the first value. Inside an array and inside an object, nothing but
    white space can follow a body that both accept."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ok = F.col("status") == 200
    out = (responses
           .withColumn("_v", F.when(ok, F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))))
           .withColumn("_w", F.when(ok, F.try_parse_json(F.concat(F.lit('{"a":'), "body", F.lit("}")))))
           .withColumn("docs", F.when(F.col("_w").isNotNull(), F.expr("try_variant_get(_v, '$[0].response.docs', 'array<variant>')")))
           .drop("_v", "_w"))
    reason = F.when(F.col("status") != 200, F.lit("status")).when(F.col("docs").isNull(), F.lit("invalid_body"))
    return out.withColumn("reason", reason)


def ok_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200, unchanged."""
    return responses.where(F.col("status") == 200)


RESPONSE_KEY = ("search_term", "begin_date", "end_date", "page")


def usable_responses(responses: DataFrame) -> DataFrame:
    """One usable response per (search_term, begin_date, end_date, page): status 200, a
    valid body, the earliest request (then smaller response_id). Keeps `docs`."""
    return judged_responses(responses).where("reason is null")


def judged_responses(responses: DataFrame) -> DataFrame:
    """All responses with `docs` and the `reason` why one isn't used: 'status', 'invalid_body' or 'repeat'.

    Each body is parsed once. A page of results has a handful of requests, which are ranked by time."""
    d = with_docs(responses)
    tries = Window.partitionBy(*RESPONSE_KEY, "reason").orderBy("requested_at", "response_id")
    repeat = F.when(F.row_number().over(tries) > 1, "repeat")
    return d.withColumn("reason", F.coalesce("reason", repeat))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses not kept, with the reason."""
    return (judged_responses(responses).where("reason is not null")
            .select("response_id", *RESPONSE_KEY, "requested_at", "status", "reason"))


def result_urls(usable: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(response_id, ordinal, search_term, page, *keep, url): one row per docs element whose
    web_url is a string; ordinal is the 1-based array position (elements without a
    url still count)."""
    el = usable.select("response_id", "search_term", "page", *keep, F.posexplode("docs").alias("p", "e"))
    url_v = F.expr("variant_get(e, '$.web_url')")
    return (el.where(F.expr("schema_of_variant(variant_get(e, '$.web_url'))") == "STRING")
            .select("response_id", (F.col("p") + 1).cast("int").alias("ordinal"), "search_term", "page", *keep,
                    url_v.cast("string").alias("url")))


def tag_splits(hits: DataFrame, classes: Classes, train_pages: int = TRAIN_PAGES) -> DataFrame:
    """Add class_name, split ('Train' below `train_pages`, else 'Test') and doc_name."""
    split = F.when(F.col("page") < train_pages, F.lit("Train")).otherwise(F.lit("Test"))
    return (hits.withColumn("class_name", classes.name_of_search_term(F.col("search_term")))
            .withColumn("split", split)
            .withColumn("doc_name", F.concat(F.col("class_name"), F.lit("_"), F.col("split"), F.lit("_"),
                                             F.col("page").cast("string"), F.col("ordinal").cast("string"),
                                             F.lit(".txt"))))


# ---- fetched pages ------------------------------------------------------------------

def is_usable_fetch() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_per_url(pages: DataFrame) -> DataFrame:
    """(url, n_fetches, last_fetch_id, last_fetched_at, last_status, ok_fetch_id).

    Repeated fetch_ids count once; the latest fetch is the largest (fetched_at,
    fetch_id); ok_fetch_id the latest with status 200 and html.
    """
    f = pages.select("url", "fetch_id", "status", time_id_key(F.col("fetched_at"), F.col("fetch_id")).alias("key"),
                     is_usable_fetch().alias("ok"))
    agg = f.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.max("key").alias("_last"),
        F.max_by("status", "key").alias("last_status"),
        F.max(F.when(F.col("ok"), F.col("key"))).alias("_ok"))
    return agg.select("url", "n_fetches", key_id(F.col("_last")).alias("last_fetch_id"),
                      key_time(F.col("_last")).alias("last_fetched_at"), "last_status",
                      key_id(F.col("_ok")).alias("ok_fetch_id"))


def page_paragraphs(pages: DataFrame) -> DataFrame:
    """(fetch_id, url, paras) for usable pages: all `<p>` elements of each page.

    Repeated fetches are not removed here; callers de-duplicate the extracted rows,
    which are much smaller than the HTML.
    """
    usable = spread_small(pages.where(is_usable_fetch()).select("fetch_id", "url", "html"))
    return usable.select("fetch_id", "url", paragraphs(F.col("html")).alias("paras"))


def _selected(paras: Column, selector: str) -> Column:
    return F.filter(paras, lambda p: F.array_contains(p["classes"], selector))


def extract_paragraphs(pages: DataFrame, selectors: tuple[str, ...] = SELECTORS) -> DataFrame:
    """(fetch_id, selector_rank, pos, url, text): one row per page, selector and
    matching paragraph."""
    per = page_paragraphs(pages)
    sel = F.array(*[F.struct(F.lit(r).alias("rank"), _selected(F.col("paras"), s).alias("ps"))
                    for r, s in enumerate(selectors)])
    rows = (per.select("fetch_id", "url", F.explode(sel).alias("s"))
            .select("fetch_id", "url", F.col("s.rank").alias("selector_rank"), F.explode("s.ps").alias("p"))
            .select("fetch_id", F.col("selector_rank").cast("int"), F.col("p.pos").alias("pos"), "url",
                    F.col("p.text").alias("text")))
    return rows.dropDuplicates(["fetch_id", "selector_rank", "pos"])


def assemble_article(paras: Column, selectors: tuple[str, ...] = SELECTORS) -> tuple[Column, Column]:
    """(text, n_paragraphs) of a page: each selector's paragraphs in order, each
    followed by a newline, selectors in rank order."""
    chosen = [_selected(paras, s) for s in selectors]
    text = F.concat(*[F.array_join(F.transform(c, lambda p: F.concat(p["text"], F.lit("\n"))), "")
                      for c in chosen])
    n = sum((F.size(c) for c in chosen[1:]), F.size(chosen[0]))
    return text, n.cast("int")


def assembled(pages: DataFrame, selectors: tuple[str, ...] = SELECTORS) -> DataFrame:
    """(fetch_id, url, n_paragraphs, text): the article of every usable page row, repeats included."""
    text, n = assemble_article(F.col("paras"), selectors)
    return page_paragraphs(pages).select("fetch_id", "url", n.alias("n_paragraphs"), text.alias("text"))


def assemble_articles(pages: DataFrame, selectors: tuple[str, ...] = SELECTORS) -> DataFrame:
    """One article per distinct usable page."""
    return assembled(pages, selectors).dropDuplicates(["fetch_id"])


def empty_extractions(pages: DataFrame, selectors: tuple[str, ...] = SELECTORS) -> DataFrame:
    """(fetch_id, url, n_p): usable pages without any selected paragraph."""
    per = page_paragraphs(pages)
    _, n = assemble_article(F.col("paras"), selectors)
    empty = keep_where(per.withColumn("_empty", n == 0), "_empty")
    return empty.select("fetch_id", "url", F.size("paras").cast("int").alias("n_p")).dropDuplicates(["fetch_id"])


def _needed_pages(pages: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Usable page rows whose fetch_id is among `fetch_ids`.

    The semi join runs before any de-duplication or extraction, so only the pages
    hits point at move; with few hits AQE broadcasts the ids and the page log is
    filtered in place.
    """
    ids = fetch_ids.select("fetch_id").where(F.col("fetch_id").isNotNull()).distinct()
    return pages.where(is_usable_fetch()).join(ids, "fetch_id", "left_semi")


def _with_fetch_id(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits with `fetch_id` of the latest usable download of their url.

    The second key has the summary of downloads shuffled for this join. Joined as it comes out of its
    aggregation, it would keep Spark from splitting a url with very many hits over several tasks."""
    latest = latest_per_url(pages).select("url", F.xxhash64("url").alias("_key"), F.col("ok_fetch_id").alias("fetch_id"))
    return hits.withColumn("_key", F.xxhash64("url")).join(latest, ["url", "_key"], "left").drop("_key")


def attach_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits with fetch_id and html of the latest usable download of their url."""
    with_id = _with_fetch_id(hits, pages)
    html = _needed_pages(pages, with_id).select("fetch_id", "html").dropDuplicates(["fetch_id"])
    return _with_fetched(with_id, html)


def _with_fetched(hits: DataFrame, fetched: DataFrame) -> DataFrame:
    """Left join on `fetch_id`. Hits without one are spread over the tasks by their url."""
    spread = hits.withColumn("_task", F.coalesce("fetch_id", F.xxhash64("url")))
    return spread.join(fetched.withColumn("_task", F.col("fetch_id")), ["_task", "fetch_id"], "left").drop("_task")


def hit_articles(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits with fetch_id and the assembled article text of that fetch ('' if none).

    Articles are extracted where pages are read, so texts are shuffled, not HTML."""
    with_id = _with_fetch_id(hits, pages)
    ids = with_id.select("fetch_id").where(F.col("fetch_id").isNotNull()).distinct()
    arts = assembled(pages).select("fetch_id", F.col("text").alias("_text")).join(ids, "fetch_id").dropDuplicates(["fetch_id"])
    return (_with_fetched(with_id, arts)
            .withColumn("text", F.coalesce("_text", F.lit(""))).drop("_text"))


def pages_as_searched(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits, which have `requested_at`, with `fetch_id` of the latest usable download of their url that isn't later."""
    fetches = pages.where(is_usable_fetch()).select("url", F.col("fetched_at").alias("requested_at"), "fetch_id")
    return with_latest_event(hits, fetches, "url", "requested_at", "fetch_id")


def articles_as_searched(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits with `fetch_id` and the article `text` of the page as it stood at `requested_at` ('' if none).

    `changed` tells whether the latest download of all gives another text; it is null without a `fetch_id`. Each page that either
    needs is read and shortened to its article once. Texts are compared by digest."""
    then = written(pages_as_searched(hits, pages), "hits-as-searched")
    both = written(_with_fetch_id(then.withColumnRenamed("fetch_id", "_then"), pages), "hits-with-pages")
    ids = both.select(F.explode(F.array("_then", "fetch_id")).alias("fetch_id")).where("fetch_id is not null").distinct()
    arts = written(assembled(pages).select("fetch_id", "text").join(ids, "fetch_id").dropDuplicates(["fetch_id"])
                   .withColumn("_digest", F.sha2("text", 256)), "needed-articles")
    now = _with_fetched(both, arts.select("fetch_id", F.col("_digest").alias("_now"))).drop("fetch_id").withColumnRenamed("_then", "fetch_id")
    return (_with_fetched(now, arts.withColumnRenamed("text", "_text"))
            .withColumn("text", F.coalesce("_text", F.lit(""))).withColumn("changed", F.col("_digest") != F.col("_now"))
            .drop("_text", "_digest", "_now"))
