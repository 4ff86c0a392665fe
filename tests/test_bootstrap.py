"""Intervals of a classifier's measures: values in plain Python, the share of intervals that hold the true value, and copies."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsclass.operators.bootstrap import measures_with_intervals, times_drawn
from newsclass.plans import pipeline_jobs

JUDGED = "unit long, label int, prediction int"


def measured(spark, rows, **more):
    found = measures_with_intervals(spark.createDataFrame(rows, JUDGED), F.col("unit"), **more).collect()
    return {(r["measure"], r["label"]): (r["value"], r["low"], r["high"]) for r in found}


def test_units_are_drawn_a_poisson_number_of_times(spark):
    n = Counter({r["k"]: r["count"] for r in spark.range(100_000).select(times_drawn(F.col("id"), F.lit(7)).alias("k")).groupBy("k").count().collect()})
    for k in range(5):
        assert n[k] / 100_000 == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.006)
    assert spark.range(50).where(times_drawn(F.col("id"), F.lit(0)) != 1).isEmpty()


def test_values_are_the_plain_measures(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 1, 2, None]), rng.choice([0, 1, 3, None])) for i in range(300)]
    got, pairs = measured(spark, rows, samples=20), [r[1:] for r in rows if r[1] is not None]
    f1 = {}
    for c in (0, 1, 2, 3):
        held, named, right = sum(a == c for a, _ in pairs), sum(b == c for _, b in pairs), sum(a == b == c for a, b in pairs)
        f1[c] = 2 * right / (held + named)
        want = (right / named if named else None, right / held if held else None, f1[c])
        assert tuple(got[m, c][0] for m in ("precision", "recall", "f1")) == pytest.approx(want)
    assert got["accuracy", None][0] == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    assert got["macro_f1", None][0] == pytest.approx(sum(f1.values()) / 4)
    assert measured(spark, rows, samples=20) == got
    assert measured(spark, []) == {}


def test_intervals_hold_the_true_value_as_often_as_stated(spark):
    rng, classes, share = random.Random(2), 150, 0.8  # each class is an experiment of its own, with the same true recall
    rows = [(c * 1000 + i, c, c if rng.random() < share else -1) for c in range(classes) for i in range(200)]
    got = measured(spark, rows, samples=200)
    held = sum(low <= share <= high for (m, c), (_, low, high) in got.items() if m == "recall" and c >= 0)
    assert 0.88 <= held / classes <= 0.99


def test_copies_say_no_more_than_one_text(spark):
    rng = random.Random(3)
    texts = [(i, 1, int(rng.random() < 0.7)) for i in range(500)]
    width = lambda rows: (lambda v: v[2] - v[1])(measured(spark, rows)["accuracy", None])
    assert width(texts * 4) == pytest.approx(width(texts))
    assert width(texts) == pytest.approx(2 * 1.96 * math.sqrt(0.7 * 0.3 / 500), rel=0.2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy_lies_in_its_interval(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {(r["measure"], r["label"]): r for r in pipeline_jobs.evaluate_naive_bayes_with_intervals(spark, tables_dir).collect()}
    overall = pipeline_jobs.evaluate_naive_bayes_from_text(spark, tables_dir).first()
    assert got["accuracy", None]["value"] == pytest.approx(overall["accuracy"])
    assert all(r["value"] is None or r["low"] <= r["value"] <= r["high"] for r in got.values())
