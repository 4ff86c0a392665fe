"""Feed-forward network (multilayer perceptron) through Spark MLlib.

MLlib trains with L-BFGS over distributed gradient aggregation (the weights are
broadcast each iteration and gradients tree-aggregated), so training scales with
the rows, not the driver. Hidden layers use sigmoid units and the output a
softmax over the classes present in training, with cross-entropy loss.

MLlib expects labels 0..C-1; labels are mapped to their position among the
classes present and predictions mapped back, so any label set works.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN_LAYERS = (5, 4)
MAX_ITER = 200
BLOCK_SIZE = 128
TOLERANCE = 1e-6
SEED = 42
PARTITION_BYTES = 64 << 20


def dense_vector(indices: Column, values: Column, width: int) -> Column:
    """MLlib vector of width `width` from sparse 1-based (indices, values)."""
    m = F.map_from_arrays(indices, values.cast("array<double>"))
    dense = F.transform(F.sequence(F.lit(1), F.lit(width)),
                        lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0)))
    return array_to_vector(dense)


@dataclass
class MlpModel:
    model: MultilayerPerceptronClassificationModel
    labels: tuple[int, ...]
    width: int

    def predict(self, df: DataFrame, indices: str = "indices", values: str = "vals") -> DataFrame:
        """Add `prediction` (label) and `probability` (array in ascending label order)."""
        feats = df.withColumn("_features", dense_vector(F.col(indices), F.col(values), self.width))
        scored = self.model.setFeaturesCol("_features").setProbabilityCol("_prob") \
            .setPredictionCol("_pred").setRawPredictionCol("_raw").transform(feats)
        prob = vector_to_array(F.col("_prob"))
        labels = F.array(*[F.lit(x) for x in self.labels])
        pos = F.array_position(F.col("probability"), F.array_max(F.col("probability")))
        return (scored.withColumn("probability", prob)
                .withColumn("prediction", F.element_at(labels, pos.cast("int")).cast("int"))
                .drop("_features", "_prob", "_pred", "_raw"))

    def weights(self, spark: SparkSession) -> DataFrame:
        """(layer, from_unit, to_unit, weight); from_unit 0 is the bias.

        MLlib stores each affine layer as an out × in matrix in column-major order
        followed by the out biases.
        """
        w = self.model.weights.toArray().tolist()
        layers = list(self.model.getLayers())
        rows, off = [], 0
        for k in range(len(layers) - 1):
            n_in, n_out = layers[k], layers[k + 1]
            for i in range(n_in):
                for o in range(n_out):
                    rows.append((k + 1, i + 1, o + 1, w[off + i * n_out + o]))
            off += n_in * n_out
            for o in range(n_out):
                rows.append((k + 1, 0, o + 1, w[off + o]))
            off += n_out
        return spark.createDataFrame(rows, "layer int, from_unit int, to_unit int, weight double")


def fit_mlp(rows: DataFrame, width: int, hidden: tuple[int, ...] = HIDDEN_LAYERS, max_iter: int = MAX_ITER,
            block_size: int = BLOCK_SIZE, seed: int = SEED, tol: float = TOLERANCE,
            label: str = "label", indices: str = "indices", values: str = "vals") -> MlpModel:
    """Train on rows of (label, 1-based indices, values).

    The dense vectors are prepared once and kept; labels and row count come from them.
    L-BFGS runs one job per iteration over all partitions, so these are sized by data
    volume (about 64 MB each). Lost blocks are recomputed from lineage.
    """
    vectors = rows.select(F.col(label).alias("_class"), dense_vector(F.col(indices), F.col(values), width).alias("_features"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {int(r["_class"]): r["count"] for r in vectors.groupBy("_class").count().collect()}
        labels = tuple(sorted(counts))
        position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("_class")) - 1
        wanted = max(1, math.ceil(sum(counts.values()) * (8 * width + 64) / PARTITION_BYTES))
        train = vectors.select(position.cast("double").alias("_label"), "_features").coalesce(wanted)
        clf = MultilayerPerceptronClassifier(layers=[width, *hidden, len(labels)], maxIter=max_iter,
                                             blockSize=block_size, seed=seed, tol=tol,
                                             labelCol="_label", featuresCol="_features")
        return MlpModel(clf.fit(train), labels, width)
    finally:
        vectors.unpersist()
