"""How sure measures of a classifier are, by a bootstrap in one pass.

A bootstrap judges many samples of the test rows, drawn with replacement. Here each row counts in each sample as often as a
Poisson number says that a hash decides, so all samples are drawn at once, and reruns agree. Copies of a text are drawn together:
they are right or wrong together, so they say no more than one text does.

Rows are first counted in `BUCKETS` random buckets, which are drawn instead of single texts. That leaves the spread of the measures as
it is, and the work on samples doesn't grow with the rows.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SAMPLES = 400
#: Chance that a Poisson number with mean 1 is at most 0, 1, 2 and so on.
AT_MOST = list(accumulate(exp(-1) / factorial(k) for k in range(12)))


def times_drawn(unit: Column, sample: Column) -> Column:
    """How often a unit counts in a sample: a Poisson number with mean 1. In sample 0 everything counts once."""
    chance = F.xxhash64(unit, sample) / 2.0**64 + 0.5
    return F.when(sample == 0, 1).otherwise(sum((F.when(chance >= p, 1).otherwise(0) for p in AT_MOST), F.lit(0)))


def measures_with_intervals(judged: DataFrame, unit: Column, level: float = 0.95, samples: int = SAMPLES, buckets: int = BUCKETS) -> DataFrame:
    """(measure, label, value, low, high): measures of `judged` (label, prediction) and the interval that holds `level` of their samples.

    `accuracy` and `macro_f1` have no label; `precision`, `recall` and `f1` have a row for each class that occurs. Rows with
    equal `unit` are drawn together. A measure is null where it divides by zero, and such samples don't count. Rows without a
    prediction are wrong, those without a label are left out. Without any row there is no measure."""
    bucket = F.pmod(F.xxhash64(unit), F.lit(buckets))
    counted = judged.where("label is not null").groupBy(bucket.alias("bucket"), "label", "prediction").agg(F.count("*").alias("n"))
    drawn = counted.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples))))
    cells = drawn.groupBy("sample", "label", "prediction").agg(F.sum(F.col("n") * times_drawn(F.col("bucket"), F.col("sample"))).alias("n"))

    sides = F.explode(F.array(F.struct(F.col("label").alias("of"), F.lit(True).alias("own")), F.struct(F.col("prediction").alias("of"), F.lit(False).alias("own"))))
    by_class = (cells.select("sample", "n", (F.col("label").eqNullSafe(F.col("prediction"))).alias("right"), sides.alias("side")).where("side.of is not null")
                .groupBy("sample", F.col("side.of").alias("label"))
                .agg(*(F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in
                       {"held": F.col("side.own"), "named": ~F.col("side.own"), "right": F.col("side.own") & F.col("right")}.items()))
                .withColumns({"precision": F.try_divide("right", "named"), "recall": F.try_divide("right", "held"),
                              "f1": F.try_divide(2 * F.col("right"), F.col("held") + F.col("named"))}))
    each = by_class.select("sample", "label", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("precision", "recall", "f1")))))
    overall = by_class.groupBy("sample").agg(F.try_divide(F.sum("right"), F.sum("held")).alias("accuracy"), F.avg("f1").alias("macro_f1"))
    total = overall.select("sample", F.lit(None).cast(judged.schema["label"].dataType).alias("label"),
                           F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("accuracy", "macro_f1")))))
    again, tail = F.when(F.col("sample") > 0, F.col("value")), (1 - level) / 2
    return (each.unionByName(total).groupBy("measure", "label")
            .agg(F.max(F.when(F.col("sample") == 0, F.col("value"))).alias("value"), F.percentile(again, tail).alias("low"), F.percentile(again, 1 - tail).alias("high")))
