"""A trained classifier saved as one bundle: model, vocabulary, lemma tables, classes.

Everything scoring depends on is frozen at training time and stored together,
so a reloaded bundle scores a document the same way whatever batch it arrives
in. All parts are written with Spark writers, so the bundle can live on any
file system the cluster shares.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import SparkSession

from newsclass.functions.lemma import Lemmatizer
from newsclass.operators.classes import Classes
from newsclass.operators.mlp import MlpModel
from newsclass.operators.naive_bayes import NaiveBayesModel
from newsclass.operators.vocabulary import Vocabulary


@dataclass
class ClassifierBundle:
    """Parts that every classifier's bundle has; subclasses say how the model itself is kept."""

    model: NaiveBayesModel | MlpModel
    vocabulary: Vocabulary
    lemmatizer: Lemmatizer
    classes: Classes

    def _save_model(self, path: str) -> dict:
        raise NotImplementedError

    @staticmethod
    def _load_model(path: str, state: dict) -> NaiveBayesModel | MlpModel:
        raise NotImplementedError

    def save(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.to_frame(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.lemmatizer.lexicon.write.mode("overwrite").parquet(f"{path}/noun_lexicon")
        self.lemmatizer.exceptions.write.mode("overwrite").parquet(f"{path}/noun_exceptions")
        spark.createDataFrame(list(zip(self.classes.labels, self.classes.names, self.classes.dirs,
                                       self.classes.search_terms)),
                              "label int, class_name string, class_dir string, search_term string") \
            .write.mode("overwrite").parquet(f"{path}/topics")
        # written last: a bundle with this part is complete
        meta = {"model": self._save_model(path), "width": self.vocabulary.width}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        meta = json.loads(spark.read.text(f"{path}/model").first()["value"])
        vocab = Vocabulary.from_frame(spark.read.parquet(f"{path}/vocabulary"), int(meta["width"]))
        lem = Lemmatizer(spark.read.parquet(f"{path}/noun_lexicon"),
                         spark.read.parquet(f"{path}/noun_exceptions"))
        classes = Classes.from_table(spark.read.parquet(f"{path}/topics"))
        return cls(cls._load_model(path, meta["model"]), vocab, lem, classes)


class NaiveBayesBundle(ClassifierBundle):
    """Naive Bayes with its parameters as JSON."""

    def _save_model(self, path: str) -> dict:
        return self.model.to_json()

    @staticmethod
    def _load_model(path: str, state: dict) -> NaiveBayesModel:
        return NaiveBayesModel.from_json(state)


class MlpBundle(ClassifierBundle):
    """The network, whose weights are kept in MLlib's own format."""

    def _save_model(self, path: str) -> dict:
        self.model.model.write().overwrite().save(f"{path}/network")
        return {"labels": self.model.labels, "width": self.model.width}

    @staticmethod
    def _load_model(path: str, state: dict) -> MlpModel:
        network = MultilayerPerceptronClassificationModel.load(f"{path}/network")
        return MlpModel(network, tuple(state["labels"]), state["width"])
