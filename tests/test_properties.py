"""Property tests: Spark expressions against plain-Python statements of the same rules,
on generated inputs (many cases per Spark job)."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsclass.functions.hashing import split_bucket
from newsclass.functions.lemma import PLURAL_RULES, Lemmatizer
from newsclass.functions.text import tokenize
from newsclass.operators.naive_bayes import fit_naive_bayes
from newsclass.operators.vectors import document_cells
from newsclass.operators.vocabulary import Vocabulary

# Letters of several scripts, digits, a vulgar fraction, combining marks, apostrophes,
# hyphens, underscores and white space: the characters tokenising has to get right.
ALPHABET = list("abcxyzABCXYZéÉñÑøßçÇåÅ") + list("ΣσςΩωЖжДд") + list("0123456789½²") + \
    ["́", "̈", "’", "'", "-", ".", ",", "_", " ", "\n", "\r", "\t", "!", "&", "中", "文"]

LEXICON = "company data datum game like market medium party price team us use vote coach box fox wife leaf man".split()
EXCEPTIONS = [("media", "medium"), ("data", "datum"), ("data", "data"), ("men", "man"), ("news", "news")]


def python_lemma(token: str) -> str:
    lexicon = set(LEXICON)
    exc: dict[str, list[str]] = {}
    for t, lemma in EXCEPTIONS:
        exc.setdefault(t, []).append(lemma)
    cands = [(len(token), 0, token)]
    if token in exc:
        cands += [(len(v), i + 1, v) for i, v in enumerate(sorted(set(exc[token])))]
    else:
        for i, (suffix, repl) in enumerate(PLURAL_RULES):
            if token.endswith(suffix):
                c = token[:len(token) - len(suffix)] + repl
                cands.append((len(c), i + 1, c))
    kept = [c for c in cands if c[2] in lexicon]
    return min(kept)[2] if kept else token


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=50, max_size=50))
def test_tokenize_matches_python_regex(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r["i"]: r["t"] for r in df.select("i", tokenize(F.col("text")).alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == regex.findall(r"[\p{L}\p{N}_]+", text.lower()), repr(text)


WORD_PARTS = st.sampled_from(LEXICON + ["part", "boxe", "wive", "lea", "me", "dat", "new", "x", ""])
SUFFIXES = st.sampled_from(["", "s", "es", "ses", "ves", "xes", "zes", "ches", "shes", "men", "ies", "a"])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(WORD_PARTS, SUFFIXES), min_size=80, max_size=80))
def test_lemmas_match_rules(spark, parts):
    tokens = sorted({a + b for a, b in parts} | {"media", "data", "men", "news", "s"})
    lem = Lemmatizer.from_lists(spark, LEXICON, EXCEPTIONS)
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = dict(lem.with_lemma(df).select("token", "lemma").collect())
    assert got == {t: python_lemma(t) for t in tokens}


def test_split_bucket_matches_python(spark):
    import hashlib
    ids = [0, 7, 42, -5, 2**62, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id bigint")
    got = dict(df.select("doc_id", split_bucket(F.col("doc_id")).alias("b")).collect())
    assert got == {i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids}


def test_vectors_do_not_depend_on_batches(spark):
    # Made-up documents for the test.
    texts = ["Markets rose; the company said the market likes companies.", "", "Teams play games. The team’s game",
             "Media apps use data", "Boxes, foxes and wives", "nothing relevant here", "votes VOTES vote"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocab = Vocabulary({"company": 1, "data": 2, "game": 3, "market": 4, "team": 5, "vote": 6, "box": 7,
                        "wife": 8}, 9)
    lem = Lemmatizer.from_lists(spark, LEXICON, EXCEPTIONS)
    a = {r["doc_id"]: (r["indices"], r["counts"]) for r in document_cells(docs, lem, vocab).collect()}
    # "wives" stays as it is: the rule ves -> f gives "wif", which is no lexicon entry.
    assert a[0] == ([1, 4], [2, 2]) and a[1] == ([], []) and a[6] == ([6], [3]) and a[4] == ([7], [1])
    # Scoring a document alone or within a batch gives the same result.
    rows = spark.createDataFrame([(0, [1, 4], [2.0, 2.0]), (1, [3, 5], [2.0, 2.0]), (1, [5], [1.0])],
                                 "label int, indices array<int>, vals array<double>")
    model = fit_naive_bayes(rows, 9)
    cells = document_cells(docs, lem, vocab)
    batch = {r["doc_id"]: (r["prediction"], r["probability"]) for r in model.predict(cells, "indices", "counts")
             .collect()}
    alone = model.predict(cells.where("doc_id = 2"), "indices", "counts").first()
    assert batch[2] == (alone["prediction"], alone["probability"])


def test_time_id_key_orders_and_decodes(spark):
    import datetime as dt

    from newsclass.functions.ordering import key_id, key_time, time_id_key
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2026, 5, 9, 17, 9, 38),
             dt.datetime(2026, 5, 9, 17, 9, 38, 1)]
    ids = [-(2**63), -1, 0, 1, 2**63 - 1]
    rows = [(t, i) for t in times for i in ids]
    df = spark.createDataFrame(rows, "ts timestamp, id bigint").withColumn("k", time_id_key(F.col("ts"), F.col("id")))
    got = df.select("ts", "id", "k", key_time(F.col("k")).alias("t2"), key_id(F.col("k")).alias("i2")).collect()
    assert all(r["t2"] == r["ts"] and r["i2"] == r["id"] for r in got)
    assert [(r["ts"], r["id"]) for r in sorted(got, key=lambda r: r["k"])] == sorted(rows)


def test_content_terms(spark):
    from newsclass.operators.classes import StopWords
    from newsclass.operators.corpus import content_terms, token_occurrences
    # Made-up documents for the test.
    docs = spark.createDataFrame([(1, "The markets and the companies said the vote was won"),
                                  (2, "Boxes of data, media and men"), (3, None)], "doc_id bigint, text string")
    words = spark.createDataFrame([("the",), ("and",), ("said",), ("was",), ("won",), ("of",), (None,)], "word string")
    occ = token_occurrences(docs, Lemmatizer.from_lists(spark, LEXICON, EXCEPTIONS)).drop("token")
    got = {tuple(r) for r in content_terms(occ, StopWords(words)).select("doc_id", "pos", "term").collect()}
    assert {(1, 2, "market"), (2, 6, "man")} <= got and not {t for _, _, t in got} & {"the", "and"}
