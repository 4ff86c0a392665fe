"""The language of a text, by kernel ridge regression on the byte strings it contains.

Two texts are alike if they contain the same strings of two to four bytes, however often: a
blended-spectrum presence kernel. A few labelled texts per language serve as landmarks, and
each text is described by its likeness to them (Nyström's method). One ridge regression per
language tells it from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsclass.llm.work import flat_bytes, spans_of

LENGTHS = (2, 3, 4)
SLOTS = 1 << 15
UNKNOWN = "und"
PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64())])
#: Small ASCII letters for capitals; digits and line breaks count as spaces.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32
FOLD[48:58] = FOLD[9:14] = 32


def presence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text with 1 in the slot of every string it contains, else 0."""
    out = np.zeros((len(offsets) - 1, SLOTS), np.float32)
    at, step = offsets[0], 1 << 20
    for row, (first, last) in enumerate(zip(offsets[:-1] - at, offsets[1:] - at, strict=True)):
        for start in range(first, last, step):
            text = FOLD[values[start:min(last, start + step + max(LENGTHS) - 1)]]
            code = text.copy()
            for n in range(2, max(LENGTHS) + 1):
                if len(text) < n:
                    break
                code = (code[:-1] << np.uint32(8)) | text[n - 1:]
                if n in LENGTHS:
                    out[row, ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(17)] = 1
    return out


def normed(rows: np.ndarray) -> np.ndarray:
    """Rows scaled so that each text's likeness to itself is 1."""
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and, for each slot, its weight for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array, batch_bytes: int = 1 << 22, batch_rows: int = 256) -> pa.Array:
        """(lang, score) of each text: a matrix product for each batch of texts."""
        values, offsets = flat_bytes(texts)
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for a, b in spans_of(offsets, batch_bytes):
            for i in range(a, b, batch_rows):
                j = min(b, i + batch_rows)
                if self.languages:
                    raw = normed(presence(values[offsets[i]:offsets[j]], offsets[i:j + 1])) @ self.weights
                    likely = np.exp(4 * (raw - raw.max(1, keepdims=True)))
                    languages[i:j] = np.array(self.languages, object)[raw.argmax(1)]
                    scores[i:j] = 1 / likely.sum(1)
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text.as_py() or "")):
                languages[i], scores[i] = UNKNOWN, 0
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], fields=list(PREDICTION))


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 60, ridge: float = 1e-2) -> LanguageModel:
    """Learn from `labelled` (`doc_id`, `text`, `lang`).

    Of each language, the `per_language` documents with the smallest hash of their id are used, and
    `landmarks` of them are landmarks. Only their slots, 4 KB each, reach the driver. Rows without
    a language or text are left out; without any row the model answers `und`.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    # Of frequent languages only ids with small hashes are ranked, three times as many as are needed, so no task gets a whole language.
    sizes = usable.groupBy("lang").agg((F.lit(3.0) * per_language / F.count("*")).alias("share"))
    chosen = (usable.join(sizes, "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("share")).drop("share")
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("n") <= per_language))

    @F.arrow_udf("binary")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array((np.packbits(presence(*flat_bytes(texts.slice(i, 1))) > 0).tobytes() for i in range(len(texts))), pa.binary())

    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("n", "lang", slots("text").alias("slots")).orderBy("lang", "n").collect())
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    x = normed(np.unpackbits(np.frombuffer(b"".join(r["slots"] for r in rows), np.uint8)).reshape(len(rows), SLOTS).astype(np.float32))
    marks = x[[r["n"] <= landmarks for r in rows]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ marks.T) @ root
    targets = np.array([[1.0 if r["lang"] == lang else -1.0 for lang in languages] for r in rows])
    share = np.array([1 / np.sum(targets[:, languages.index(r["lang"])] > 0) for r in rows])[:, None]  # languages weigh the same
    solved = np.linalg.solve(features.T @ (share * features) + ridge * np.eye(features.shape[1]), features.T @ (share * targets))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def predictions(model: LanguageModel, texts: Column) -> Column:
    """(`lang`, `score`) of each text; (`und`, 0) where it is null or has no letter."""
    @F.arrow_udf("struct<lang: string, score: double>")
    def of(values: pa.Array) -> pa.Array:
        return model.predict(values)

    return of(texts)
