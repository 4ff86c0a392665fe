"""Parsing LIBSVM text lines with built-in expressions.

A line is 'label i:v i:v ...'. Leading and trailing spaces, tabs and CR are
ignored and runs of spaces or tabs separate fields. Checks run in order and the
first failure names the error:

  blank  no field at all
  label  first field not a decimal number equal to one of the class labels
  cell   a later field not 'i:v' (i decimal digits, v a decimal number)
  range  an index below 1 or above the vector width
  order  indices not strictly ascending (so repeats fail too)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
LABEL_PATTERN = f"^{NUMBER}$"
CELL_PATTERN = f"^[0-9]+:{NUMBER}$"


def parse_lines(df: DataFrame, line_col: str, labels: list[int], width: int) -> DataFrame:
    """Add `error`, `label`, `indices` and `vals` to each row of `df`.

    Only native array and regex functions are used (no per-cell lambdas): one
    regex validates all cells of a line, `regexp_extract_all` pulls indices and
    values, and order is checked by comparing the indices with their sorted,
    de-duplicated copy.
    """
    trimmed = F.regexp_replace(F.col(line_col), r"^[ \t\r]+|[ \t\r]+$", "")
    staged = (df.withColumn("_t", trimmed)
              .withColumn("_head", F.regexp_extract(F.col("_t"), r"^[^ \t]*", 0))
              .withColumn("_label", F.col("_head").try_cast("double"))
              .withColumn("_idx", F.regexp_extract_all(F.col("_t"), F.lit(r"[ \t]([0-9]+):"), 1)
                          .try_cast("array<bigint>"))
              .withColumn("_vals", F.regexp_extract_all(F.col("_t"), F.lit(r":([^ \t]*)"), 1)
                          .try_cast("array<double>")))
    idx = F.col("_idx")
    cells_ok = F.col("_t").rlike(f"^[^ \\t]+([ \\t]+[0-9]+:{NUMBER})*+$")  # possessive: long lines would overflow the stack
    in_range = (F.size(F.array_compact(idx)) == F.size(idx)) & (
        (F.size(idx) == 0) | ((F.array_min(idx) >= 1) & (F.array_max(idx) <= width)))
    ascending = idx == F.array_sort(F.array_distinct(idx))
    error = (F.when(F.col("_t") == "", F.lit("blank"))
             .when(~(F.col("_head").rlike(LABEL_PATTERN) & F.col("_label").isin([float(x) for x in labels])),
                   F.lit("label"))
             .when(~cells_ok, F.lit("cell"))
             .when(~in_range, F.lit("range"))
             .when(~ascending, F.lit("order")))
    valid = F.col("error").isNull()
    return (staged.withColumn("error", error)
            .withColumn("label", F.when(valid, F.col("_label").cast("int")))
            .withColumn("indices", F.when(valid, idx.cast("array<int>")))
            .withColumn("vals", F.when(valid, F.col("_vals")))
            .drop("_t", "_head", "_idx", "_vals", "_label"))
