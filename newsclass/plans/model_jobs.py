"""Jobs over the LIBSVM training and scoring files: parsing, profiling, models.

Training lines are the valid lines of files under `classify_input/`; lines to
classify are the valid lines under `fileclassify/`. The vector width is the
largest line number of the frozen vocabulary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.functions.hashing import is_train
from newsclass.functions.libsvm import parse_lines
from newsclass.operators.corpus import keep_where
from newsclass.operators.mlp import fit_mlp
from newsclass.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from newsclass.operators.vocabulary import load_vocabulary
from newsclass.plans.context import Workload

TRAIN_PREFIX = "classify_input/"
SCORE_PREFIX = "fileclassify/"
TOP_FEATURES = 10


def parsed_lines(w: Workload) -> DataFrame:
    """Every LIBSVM line with (valid, error, label, indices, vals)."""
    width = w.feature_width
    parsed = parse_lines(w.tables.libsvm_lines.select("path", "line_no", "line"), "line",
                         list(w.classes.labels), width)
    return parsed.select("path", "line_no", F.col("error").isNull().alias("valid"), "error", "label", "indices",
                         "vals")


def valid_lines(w: Workload, prefix: str) -> DataFrame:
    """Valid lines of the files under `prefix`: the prefix test reaches the scan, and
    valid lines are kept after parsing, each line parsed once."""
    width = w.feature_width
    lines = w.tables.libsvm_lines.select("path", "line_no", "line").where(F.col("path").startswith(prefix))
    parsed = parse_lines(lines, "line", list(w.classes.labels), width)
    return keep_where(parsed.withColumn("_valid", F.col("error").isNull()).drop("line", "error"), "_valid")


def split_key() -> F.Column:
    """Split key of a line: '<path>:<line_no>'."""
    return F.concat_ws(":", F.col("path"), F.col("line_no").cast("string"))


def _nb_on_all_training(w: Workload) -> NaiveBayesModel:
    return fit_naive_bayes(valid_lines(w, TRAIN_PREFIX), w.feature_width)


def _holdout_predictions(w: Workload) -> DataFrame:
    rows = valid_lines(w, TRAIN_PREFIX).withColumn("_train", is_train(split_key()))
    model = fit_naive_bayes(rows.where("_train"), w.feature_width)
    return model.predict(rows.where(~F.col("_train")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """(n, n_correct, accuracy) of rows with `label` and `prediction`; accuracy null for no rows."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).select("n", "n_correct", F.try_divide(F.col("n_correct"), F.col("n")).cast("double").alias("accuracy"))


def parse_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every LIBSVM line parsed into label and cells, or flagged with the first error."""
    return parsed_lines(Workload(spark, tables_dir))


def libsvm_matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-zero cells and largest value per file and label, over valid lines."""
    w = Workload(spark, tables_dir)
    v = keep_where(parsed_lines(w), "valid")
    nz = F.filter(F.col("vals"), lambda x: x != 0)
    return (v.select("path", "label", F.size(nz).alias("nnz"), F.array_max(nz).alias("mx"))
            .groupBy("path", "label")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("nnz").cast("bigint").alias("n_cells"),
                 F.max("mx").alias("max_value"))
            .withColumn("mean_cells", F.col("n_cells") / F.col("n_rows")))


def _value_text(v: F.Column) -> F.Column:
    """Shortest decimal form, without an exponent where 38 digits hold it."""
    short = v.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    exact = short.try_cast("decimal(38,18)").cast("double") == v
    return F.when(v == F.floor(v), v.cast("decimal(38,0)").cast("string")).when(exact, plain).otherwise(short)


def conflicting_label_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical training vectors recorded under two or more labels."""
    w = Workload(spark, tables_dir)
    v = valid_lines(w, TRAIN_PREFIX)
    cells = F.filter(F.arrays_zip(F.col("indices").alias("i"), F.col("vals").alias("v")), lambda c: c["v"] != 0)
    text = F.array_join(F.transform(cells, lambda c: F.concat(c["i"].cast("string"), F.lit(":"),
                                                              _value_text(c["v"]))), " ")
    return (v.select(text.alias("cells"), "label")
            .groupBy("cells").agg(F.array_sort(F.collect_set("label")).alias("labels"),
                                  F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("labels") >= 2))


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priors and likelihoods of naive Bayes (λ = 1) fitted on every valid training line."""
    w = Workload(spark, tables_dir)
    return _nb_on_all_training(w).parameters(spark)


def evaluate_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of naive Bayes on a stable 80/20 split of the training lines."""
    return accuracy(_holdout_predictions(Workload(spark, tables_dir)))


def confusion_matrix_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per (true label, predicted label) of the naive Bayes hold-out evaluation."""
    pred = _holdout_predictions(Workload(spark, tables_dir))
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def naive_bayes_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vocabulary terms with the highest likelihood in each class."""
    w = Workload(spark, tables_dir)
    model = _nb_on_all_training(w)
    rows = []
    for label, lik in zip(model.labels, model.log_likelihood):
        order = sorted(range(model.width), key=lambda j: (-lik[j], j))[:TOP_FEATURES]
        rows += [(label, r + 1, j + 1, lik[j]) for r, j in enumerate(order)]
    top = spark.createDataFrame(rows, "label int, rank int, feature_index int, log_likelihood double")
    vocab = load_vocabulary(w.tables.feature_terms)
    return (top.join(vocab, "feature_index", "left")
            .select("label", "rank", w.classes.name_of(F.col("label")).alias("class_name"),
                    "feature_index", "term", "log_likelihood"))


def classify_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain naive Bayes on all training lines and classify every line to classify."""
    w = Workload(spark, tables_dir)
    model = _nb_on_all_training(w)
    scored = model.predict(valid_lines(w, SCORE_PREFIX))
    return scored.select("path", "line_no", "prediction",
                         w.classes.name_of(F.col("prediction")).alias("class_name"), "probability")


def _mlp_holdout_predictions(w: Workload) -> DataFrame:
    rows = valid_lines(w, TRAIN_PREFIX).withColumn("_train", is_train(split_key()))
    model = fit_mlp(rows.where("_train"), w.feature_width)
    return model.predict(rows.where(~F.col("_train")))


def evaluate_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the 5-4 hidden-layer network on the stable 80/20 split."""
    return accuracy(_mlp_holdout_predictions(Workload(spark, tables_dir)))


def confusion_matrix_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per (true label, predicted label) of the network's hold-out evaluation."""
    pred = _mlp_holdout_predictions(Workload(spark, tables_dir))
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def fit_mlp_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the 5-4 hidden-layer network trained on every valid training line."""
    w = Workload(spark, tables_dir)
    return fit_mlp(valid_lines(w, TRAIN_PREFIX), w.feature_width).weights(spark)


def classify_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the network on all training lines and classify every line to classify."""
    w = Workload(spark, tables_dir)
    model = fit_mlp(valid_lines(w, TRAIN_PREFIX), w.feature_width)
    scored = model.predict(valid_lines(w, SCORE_PREFIX))
    return scored.select("path", "line_no", "prediction",
                         w.classes.name_of(F.col("prediction")).alias("class_name"), "probability")
