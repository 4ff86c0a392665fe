"""Operators on small hand-written inputs with known answers."""

import math
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from newsclass.functions.html import paragraphs
from newsclass.functions.lemma import Lemmatizer
from newsclass.functions.libsvm import parse_lines
from newsclass.functions.text import split_lines, tokenize
from newsclass.operators import crawl as CR
from newsclass.operators.naive_bayes import fit_naive_bayes
from newsclass.operators.numbering import with_sequence
from newsclass.operators.vectors import document_cells, sparse_libsvm_line
from newsclass.operators.vocabulary import Vocabulary, class_term_counts, number_vocabulary, top_terms_per_class

LEXICON = "company data datum game like market medium party price team us use vote coach".split()
EXCEPTIONS = [("media", "medium"), ("data", "datum"), ("data", "data")]


def test_tokenize_unicode_and_separators(spark):
    df = spark.createDataFrame([("Brånholt’s U.S. co_op 3rd fiancé",), (None,)], "text string")
    got = [r[0] for r in df.select(tokenize(F.col("text"))).collect()]
    assert got == [["brånholt", "s", "u", "s", "co_op", "3rd", "fiancé"], []]


def test_split_lines_rules(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\r\n\rb",), ("",), (None,), ("x",)], "text string")
    got = [r[0] for r in df.select(split_lines(F.col("text"))).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], [], ["x"]]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_only_the_last_separator_is_dropped(spark, end):
    df = spark.createDataFrame([(f"a{end}{end}",), (f"{end}{end}",), (end,), (f"a{end} {end}",)], "text string")
    got = [r[0] for r in df.select(split_lines(F.col("text"))).collect()]
    assert got == [["a", ""], ["", ""], [""], ["a", " "]]


@pytest.mark.parametrize("more", [0, 120_000])
def test_lemmas(spark, more):
    lexicon = LEXICON + [f"w{i}q" for i in range(more)]
    lem = Lemmatizer.from_lists(spark, lexicon, EXCEPTIONS)
    toks = spark.createDataFrame([(t,) for t in "parties media data uses apps coaches 3rd s".split()], "token string")
    got = dict(lem.with_lemma(toks).select("token", "lemma").collect())
    assert got == {"parties": "party", "media": "medium", "data": "data", "uses": "us", "apps": "apps",
                   "coaches": "coach", "3rd": "3rd", "s": "s"}


def test_mini_corpus_vocabulary_and_lines(spark):
    # Made-up articles for the test, with labels 0..3.
    rows = [(1, 0, "Markets rose. The company said the market likes companies."),
            (2, 0, "Price, price and 3rd-quarter market data"),
            (3, 1, "The party won the vote; parties count votes"),
            (4, 1, "Vote on the market"),
            (5, 2, "Teams play games. The team’s game"),
            (6, 2, "It is on"),
            (7, 3, "Media apps use data; the company sells company data"),
            (8, 3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, label int, text string")
    lem = Lemmatizer.from_lists(spark, LEXICON, EXCEPTIONS)
    stop = set("the and on it is a said like won".split())
    tokens = docs.select("doc_id", "label", F.explode(tokenize(F.col("text"))).alias("token"))
    terms = (lem.with_lemma(tokens, "token", "term")
             .where(F.col("term").rlike(r"^\p{L}{3,}$") & ~F.col("term").isin(sorted(stop))))
    top = top_terms_per_class(class_term_counts(terms), 2)
    vocab_df = number_vocabulary(top)
    vocab = Vocabulary.from_frame(vocab_df)
    assert sorted(vocab.index.items(), key=lambda kv: kv[1]) == [
        ("company", 1), ("data", 2), ("game", 3), ("market", 4), ("party", 5), ("team", 6), ("vote", 7)]
    cells = document_cells(docs, lem, vocab).where(F.size("indices") > 0)
    lines = dict(cells.select("doc_id", sparse_libsvm_line(F.col("label"), F.col("indices"), F.col("counts")))
                 .collect())
    assert lines == {1: "0 1:2 4:2", 2: "0 2:1 4:1", 3: "1 5:2 7:2", 4: "1 4:1 7:1", 5: "2 3:2 6:2",
                     7: "3 1:2 2:2"}


def test_naive_bayes_fixture(spark):
    rows = spark.createDataFrame([(0, [1, 2], [2.0, 1.0]), (0, [1], [1.0]), (1, [2, 3], [1.0, 3.0])],
                                 "label int, indices array<int>, vals array<double>")
    model = fit_naive_bayes(rows, 3)
    assert [round(math.exp(x), 9) for x in model.log_prior] == [round(3 / 5, 9), round(2 / 5, 9)]
    assert [[round(math.exp(x), 9) for x in r] for r in model.log_likelihood] == [
        [round(4 / 7, 9), round(2 / 7, 9), round(1 / 7, 9)], [round(1 / 7, 9), round(2 / 7, 9), round(4 / 7, 9)]]
    test = spark.createDataFrame([(1, [1, 3], [1.0, 1.0]), (2, [], [])],
                                 "id int, indices array<int>, vals array<double>")
    got = {r["id"]: (r["prediction"], [round(p, 9) for p in r["probability"]])
           for r in model.predict(test).collect()}
    assert got == {1: (0, [0.6, 0.4]), 2: (0, [0.6, 0.4])}
    # Labels {0, 2}: predictions name the label, not its position.
    rows2 = spark.createDataFrame([(0, [1, 2], [2.0, 1.0]), (0, [1], [1.0]), (2, [2, 3], [1.0, 3.0])],
                                  "label int, indices array<int>, vals array<double>")
    pred = fit_naive_bayes(rows2, 3).predict(spark.createDataFrame(
        [([2, 3], [1.0, 3.0])], "indices array<int>, vals array<double>")).first()
    assert pred["prediction"] == 2


def test_libsvm_parse_cases(spark):
    lines = ["0 1:2 3:1", "1", "1 1:0 2:1 5:0", "0 3:2 1:1", "  2.0\t1:1  ", "4 1:1", "Business 1:1",
             "0 1:x", "0 0:1", "0 2:1 2:1", "", " \r", "3 1:1e0 2:-1.5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    got = {r["line_no"]: (r["error"], r["label"], r["indices"], r["vals"])
           for r in parse_lines(df, "line", [0, 1, 2, 3], 5).collect()}
    assert got[0] == (None, 0, [1, 3], [2.0, 1.0])
    assert got[1] == (None, 1, [], [])
    assert got[2] == (None, 1, [1, 2, 5], [0.0, 1.0, 0.0])
    assert got[3][0] == "order"
    assert got[4] == (None, 2, [1], [1.0])
    assert got[5][0] == "label" and got[6][0] == "label"
    assert got[7][0] == "cell" and got[8][0] == "range" and got[9][0] == "order"
    assert got[10][0] == "blank" and got[11][0] == "blank"
    assert got[12] == (None, 3, [1, 2], [1.0, -1.5])


def test_result_urls_from_bodies(spark):
    bodies = [(1, "sports", 0, 200, '{"response":{"docs":[{"web_url":"u1"},{"x":1},{"web_url":"u2"}]}}'),
              (2, "sports", 1, 200, "{bad"), (3, "sports", 2, 500, '{"response":{"docs":[]}}')]
    df = spark.createDataFrame(bodies, "response_id bigint, search_term string, page int, status int, body string") \
        .withColumn("begin_date", F.current_date()).withColumn("end_date", F.current_date()) \
        .withColumn("requested_at", F.current_timestamp())
    hits = CR.result_urls(CR.usable_responses(df)).select("response_id", "ordinal", "url").collect()
    assert [tuple(r) for r in hits] == [(1, 1, "u1"), (1, 3, "u2")]


class _ParagraphParser(HTMLParser):
    """Paragraphs by the HTML rules, for comparison: p closes at </p> and at the tags of elements
    that hold paragraphs."""

    HOLDERS = set("address article aside blockquote body center details dialog div dl dd dt fieldset figcaption figure footer "
                  "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section table tbody td tfoot th "
                  "thead tr ul".split())

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.cur, self.skip = [], None, 0

    RAW = ("script", "style", "title", "textarea")

    def handle_starttag(self, tag, attrs):
        if self.skip and tag not in self.RAW:
            return
        if tag in self.RAW:
            self.skip += 1
        if tag in self.HOLDERS and self.cur is not None:
            self.out.append(self.cur)
            self.cur = None
        if tag == "p":
            cls = dict(attrs).get("class") or ""
            self.cur = [cls.split(), ""]

    def handle_endtag(self, tag):
        if tag in self.RAW:
            self.skip = max(0, self.skip - 1)
            return
        if self.skip:
            return
        if self.cur is not None and tag in self.HOLDERS:
            self.out.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.cur is not None and not self.skip:
            self.cur[1] += data

    def close(self):
        super().close()
        if self.cur is not None:
            self.out.append(self.cur)


def _python_paragraphs(html):
    p = _ParagraphParser()
    p.feed(html)
    p.close()
    return [(i + 1, c, t) for i, (c, t) in enumerate(p.out)]


def test_paragraphs_fixture(spark):
    html = ('<title>T <p class="alt">not a paragraph</title><p class="alt">B</p>'
            '<p class="lead body">A &amp; <a href="/x">a</a></p>'
            '<script>var t="<p class=\'body\'>js</p>";</script><p class="body alt">C</p>'
            '<p class="body-x">no</p><p>no</p>')
    df = spark.createDataFrame([(1, "u", 200, html)], "fetch_id bigint, url string, status int, html string")
    rows = CR.extract_paragraphs(df, ("body", "alt")).select("selector_rank", "pos", "text").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 2, "A & a"), (0, 3, "C"), (1, 1, "B"), (1, 3, "C")]
    assert _python_paragraphs(html)[0] == (1, ["alt"], "B")


@pytest.mark.parametrize("html, expected", [
    ("<p>a <button>b</button> c <x-tag>d</x-tag> <label>e</label>f", ["a b c d ef"]),
    ("<object><p>a</object>b", ["a"]),
    ("<BUTTON><p>a <object>b</object> c</BUTTON >d<object>e</object>", ["a b c"]),
    ("<p>a <objects>b</objects> <object><button>c</button></object> d", ["a b c d"]),
    ("<ul><li><p>a<li>b</ul>", ["a"]),
    ("<dl><dd><p>a<dt>b</dl>", ["a"]),
    ("<table><tr><td><p>a<td>b</table>", ["a"]),
    ("<div><p>a</div>b", ["a"]),
    ("<p title='a>b'>c <a title=\"d>e\">f</a>", ["c f"]),
    ("<p>&eacute;&#146;&#38;lt;&#8217;&#x2019;&AMP;&copy2 &notit; &unknown; & &#0;&#99999999999;", ["é’&lt;’’&©2 ¬it; &unknown; & \ufffd\ufffd"]),
    ("<p>don't > stop", ["don't > stop"]),
    ("<p>a<P>b<pre>c", ["a", "b"]),
])
def test_paragraph_texts(spark, html, expected):
    (row,) = spark.createDataFrame([(html,)], "html string").select(paragraphs(F.col("html")).alias("p")).collect()
    assert [p["text"] for p in row["p"]] == expected


def test_class_attribute_after_a_quoted_bracket(spark):
    (row,) = spark.createDataFrame([('<p data-x="a>b" class="story-content big">x',)], "html string").select(paragraphs(F.col("html")).alias("p")).collect()
    assert row["p"][0]["classes"] == ["story-content", "big"]


@pytest.mark.parametrize("end, error", [("", None), (" 9:x", "cell")])
def test_long_libsvm_lines(spark, end, error):
    line = "0 " + " ".join(f"{i}:1" for i in range(1, 200_001)) + end
    (row,) = parse_lines(spark.createDataFrame([(line,)], "line string"), "line", [0, 1], 200_000).select("error", F.size("indices").alias("n")).collect()
    assert row["error"] == error and (error or row["n"] == 200_000)


@pytest.mark.parametrize("body, valid", [
    ('{"response":{"docs":[]}}', True), (' {"response":{"docs":[]}} \n', True), ('{"a":1,"a":2,"response":{"docs":[]}}', True),
    ('{"response":{"docs":[]}}}', False), ('{"response":{"docs":[]}} x}', False), ('{"response":{"docs":[]}}{}', False),
    ('{"response":{"docs":[]}}],{}', False), ('{"response":{"docs":[]}', False), (None, False)])
def test_bodies_must_be_one_json_value(spark, body, valid):
    (row,) = CR.with_docs(spark.createDataFrame([(200, body)], "status int, body string")).select("reason").collect()
    assert (row["reason"] is None) == valid


def test_paragraphs_match_html_parser_on_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/fetched_pages.parquet").where(
        (F.col("status") == 200) & F.col("html").isNotNull()).dropDuplicates(["fetch_id"])
    got = pages.select("fetch_id", "html", paragraphs(F.col("html")).alias("p")).collect()
    assert got
    for r in got:
        mine = [(p["pos"], p["classes"], p["text"]) for p in r["p"]]
        assert mine == _python_paragraphs(r["html"]), r["fetch_id"]


def test_sequence_ids_are_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"))
    got = with_sequence(df, ["k"], 10, "seq").collect()
    assert sorted(r["seq"] for r in got) == list(range(10, 1010))
    assert [r["k"] for r in sorted(got, key=lambda r: r["seq"])] == sorted(r["k"] for r in got)


def test_a_url_with_very_many_hits_is_split_over_tasks(spark):
    url = lambda i: F.when(i % 3 == 0, "http://live").otherwise(F.concat(F.lit("http://a/"), i % 5000))
    hits = spark.range(200_000, numPartitions=8).select(F.col("id").alias("response_id"), url(F.col("id")).alias("url"))
    pages = spark.range(15_000).select(F.col("id").alias("fetch_id"), url(F.col("id")).alias("url"), F.timestamp_seconds("id").alias("fetched_at"),
                                       F.lit(200).alias("status"), F.lit("<p>").alias("html"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = CR.attach_pages(hits, pages)
        assert len(found.collect()) == 200_000
        assert "SortMergeJoin(skew=true) [url#" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
