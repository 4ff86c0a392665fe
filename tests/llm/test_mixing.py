"""The mix of sources against the stepwise definition of its targets."""

import random
import re
from collections import defaultdict

import pytest

from newsclass.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, place string"


def shares(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets, by giving what is left over to the other sources again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, open_ = {}, share * sum(sizes.values()), set(order)
    while True:
        level = rest / max(1, sum(weight[s] for s in open_))
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    names = ["a"] * 300 + ["B"] * 5 + ["c", None, "é", "z"] * 60 + [""] * 7
    texts = [" ".join(["word"] * int(rng.paretovariate(1))) for _ in names]
    odd = [None, "", " \t\n", " one\x0btwo\x0c three four ", "x" * 100_000, "tail "]
    return [(i, t, s, 1, "x") for i, (t, s) in enumerate(zip([*texts, *odd], [*names, *(["odd"] * len(odd))], strict=True))]


def test_each_source_comes_near_its_target(spark, rows):
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    sizes = defaultdict(int)
    for r, n in zip(rows, size, strict=True):
        sizes[r[2]] += n
    want = shares(sizes)
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    taken = defaultdict(int)
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 2
        assert r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
    assert len(found) == len(rows)
    largest = {s: max(n for r, n in zip(rows, size, strict=True) if r[2] == s) for s in sizes}
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    assert abs(sum(taken.values()) - 1.5 * sum(size)) < 0.02 * sum(size)


def test_a_rerun_on_rows_dealt_otherwise_agrees(spark, rows):
    first, again = (mixing.mix(spark.createDataFrame(r, SCHEMA).repartition(n)).select("doc_id", "copies").collect() for r, n in ((rows, 3), (rows[::-1], 7)))
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_the_mix_repeats_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = mixing.mix(docs)
    out = mixing.mixed(docs, copies)
    assert out.columns == docs.columns and out.count() == copies.agg({"copies": "sum"}).first()[0]


def test_nothing_and_only_empty_texts_to_mix(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    got = mixing.mix(spark.createDataFrame([(None, None, None, 0, ""), (None, None, None, 0, ""), (1, "", "a", 0, "")], SCHEMA)).collect()
    assert [(r["size"], r["target"], r["copies"]) for r in got] == [(0, 0.0, 0)] * 3
