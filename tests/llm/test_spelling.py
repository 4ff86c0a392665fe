"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from newsclass.llm import graph, spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def plain(texts, least_length=6, least_count=5, ratio=5):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def changed(rng, word):  # misspellings made up for the test
    at, letter = rng.randrange(len(word) + 1), rng.choice("abéÿ÷")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("block_rows", [4096, 6])
def test_variants_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(graph.in_blocks, "__defaults__", (block_rows,))
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "word" * 500]
    bag = []
    for w in words:
        bag += [w] * rng.choice([5, 30, 150])
        for _ in range(6):
            v = changed(rng, w)
            bag += [v.upper() if v.isascii() else v] * rng.choice([1, 5, 6, 30])
            bag += [changed(rng, v)] * 5
    rng.shuffle(bag)
    texts = [rng.choice([" ", ", ", "1", "\n", "ā", "日"]).join(bag[i:i + 50]) for i in range(0, len(bag), 50)] + [None, "", "short", "É" * 6 + " " + "é" * 6]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = [tuple(r) for r in spelling.variants(docs).collect()]
    want = plain(texts)
    assert len(got) == len(want) and set(got) == want
    assert sum(f is not None and f != r for _, f, r, *_ in want) > 3  # some forms have forms


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0


def test_a_task_sends_its_counts_on_when_it_holds_many(spark, monkeypatch):
    texts = [" ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[j % 10]}" for j in range(40)) for i in range(100)]
    monkeypatch.setattr(spelling, "HELD", 7)
    got = dict(map(tuple, spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()))
    assert got == Counter(w for t in texts for w in t.split())
