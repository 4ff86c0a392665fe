"""Stored sketches: ranges of days equal exact counts while all terms fit, and stay within the stated error when they don't."""

import datetime as dt
import random
from collections import Counter

from newsclass.operators.heavy_hitters import term_sketches, top_terms_of_sketches
from newsclass.plans.context import Workload
from newsclass.plans.text_jobs import class_term_counts_frame
from newsclass.sources.tables import SCHEMAS
from newsclass.streaming import term_sketches as S
from tests.compare import rows_of_spark

WORDS = "market price team coach party election phone chip".split()


def made_up_articles(n: int) -> list[tuple]:
    """Articles of ten days, some without text or without a class."""
    rng, start = random.Random(3), dt.datetime(2026, 1, 28)
    return [(i, f"corpus/{i}.txt", rng.choice(["Business", "tech ", "Sports", "misc"]), None, rng.choice([None, "", " ".join(rng.choices(WORDS, k=12))]),
             start + dt.timedelta(hours=rng.randrange(240))) for i in range(n)]


def test_any_range_of_days_equals_a_recount(spark, data_root, tmp_path):
    rows, arrived, base = made_up_articles(90), str(tmp_path / "articles"), str(tmp_path / "job")
    w = Workload(spark, f"{data_root}/sf0.001")
    for cut in (rows[:30], rows[30:31], rows[31:], []):  # each call goes on where the one before stopped
        spark.createDataFrame(cut, SCHEMAS["articles"]).write.mode("append").parquet(arrived)
        S.run_to_end(S.sketch_stream(spark.readStream.schema(SCHEMAS["articles"]).option("maxFilesPerTrigger", 3).parquet(arrived), w, base))
    for first, last in ((None, None), (dt.date(2026, 1, 30), dt.date(2026, 2, 3)), (dt.date(2026, 2, 2), None), (dt.date(2027, 1, 1), None)):
        own = [r for r in rows if (first or dt.date.min) <= r[5].date() <= (last or dt.date.max)]
        want = rows_of_spark(class_term_counts_frame(w, spark.createDataFrame(own, SCHEMAS["articles"])))
        assert rows_of_spark(top_terms_of_sketches(S.stored_sketches(spark, base, first, last), 100), ["label", "term", "n_est"]) == want


def test_repeated_and_broken_attempts_at_a_batch_count_once(spark, data_root, tmp_path):
    base = str(tmp_path)
    one = term_sketches(spark.createDataFrame([(1, dt.date(2026, 1, 1), "market")] * 5, "label int, day date, term string"), ("label", "day"))
    for attempt in ("a", "b", "c"):
        one.write.parquet(f"{base}/sketches/batch=0/attempt={attempt}")
    (tmp_path / "sketches/batch=0/attempt=a/_SUCCESS").unlink()
    assert [tuple(r) for r in top_terms_of_sketches(S.stored_sketches(spark, base), 9).collect()] == [(1, "market", 5, 1)]


def test_merged_sketches_stay_within_the_stated_error(spark):
    rng, counters = random.Random(5), 256
    terms = [(day, f"w{int(rng.paretovariate(0.7)) % 5000}") for day in range(20) for _ in range(3000)]
    exact = Counter(t for _, t in terms)
    sketches = term_sketches(spark.createDataFrame(terms, "day int, term string").selectExpr("1 as label", "*"), ("label", "day"), counters)
    got = {r["term"]: r["n_est"] for r in top_terms_of_sketches(sketches, 20, counters=counters).collect()}
    error = 3.5 * len(terms) / counters
    assert len(exact) > 4 * counters and got and all(abs(n - exact[t]) <= error for t, n in got.items())
    assert {t for t, n in exact.items() if n > sorted(exact.values())[-20] + 2 * error} <= got.keys()
