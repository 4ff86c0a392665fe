"""The split without leaks: groups by a plain comparison of texts, and its bounds."""

import random
from collections import Counter, defaultdict

import pytest

from newsclass.operators.splits import split_groups
from newsclass.plans import text_jobs


def check_shares(rows, groups):
    """`rows`: (doc_id, label, split); `groups`: lists of doc_ids."""
    label, split = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    assert all(len({split[d] for d in g}) == 1 for g in groups)
    n, tested, mixed = Counter(label.values()), Counter(label[d] for d in label if split[d] == "test"), Counter()
    for g in groups:
        if len({label[d] for d in g}) > 1:
            mixed.update(label[d] for d in g)
    largest = max(map(len, groups))
    assert all(abs(tested[c] - n[c] / 5) <= max(largest, mixed[c] / 5) for c in n)
    return tested


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_stay_together_and_classes_in_proportion(spark, data_root, folder):
    texts = {r["doc_id"]: r for r in text_jobs.load_labelled_corpus(spark, f"{data_root}/{folder}").where("valid").collect()}
    groups = defaultdict(list)
    for doc_id, r in texts.items():
        groups[" ".join(r["text"].lower().split()) or doc_id].append(doc_id)
    got = text_jobs.split_corpus_without_leaks(spark, f"{data_root}/{folder}").collect()
    assert {(r["doc_id"], r["label"], r["group_id"]) for r in got} == {(d, texts[d]["label"], min(g)) for g in groups.values() for d in g} and len(got) == len(texts)
    tested = check_shares([(r["doc_id"], r["label"], r["split"]) for r in got], list(groups.values()))
    assert sum(tested.values()) == pytest.approx(len(got) / 5, abs=5)


def test_large_and_mixed_groups_and_other_orders(spark):
    rng = random.Random(3)
    group = [rng.choice(["huge"] * 6 + ["mixed"] * 3 + [f"g{i % 40}", f"s{i}"]) for i in range(900)]
    rows = [(i, 1 if g == "huge" else rng.choice([0, 1, 2]) if g == "mixed" else len(g) % 3, g) for i, g in enumerate(group)]
    first, again = (sorted(map(tuple, split_groups(spark.createDataFrame(r, "doc_id long, label int, group string").repartition(n)).collect())) for r, n in ((rows, 2), (rows[::-1], 9)))
    assert first == again
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)
    check_shares([(d, c, s) for d, c, _, s in first], list(members.values()))


def test_nothing_to_split(spark):
    assert split_groups(spark.createDataFrame([], "doc_id long, label int, group string")).collect() == []
