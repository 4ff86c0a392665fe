"""How likely a text is worth training on: logistic regression on hashed words and word pairs.

The model is learned with the follow-the-regularised-leader update, which keeps weights of
rare features at zero. A text's score is the sparse dot product of its features' shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsclass.llm.work import flat_bytes, spans_of, written

BUCKET_BITS = 18
#: Bytes by kind: 0 ends words, 1 letters and digits, 2 marks. Capitals count as small letters, digits as 0.
KIND = np.full(256, 2, np.uint8)
KIND[:33] = 0
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] += np.uint64(32)
FOLD[48:58] = 48
FACTOR = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(PIECE + 1, FACTOR), _powers(PIECE + 1, pow(FACTOR, -1, 1 << 64))


def _pieces(values: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of `PIECE` bytes at most that end with a text or a word. So a text's features don't depend on the texts around it.
    Only a word that is longer by itself is cut."""
    start = 0
    while start < len(values):
        end = start + PIECE
        if end < len(values):
            ends = np.flatnonzero((KIND[values[start:end]] == 0) | (text_of[start:end] != text_of[start + 1:end + 1]))
            end = start + int(ends[-1]) + 1 if len(ends) else end
        yield start, min(end, len(values))
        start = end


def features(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of adjacent words of some texts, and the text of each."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    buckets, owners = [], []
    before = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # the last word so far and its text, for the next pair
    for start, end in _pieces(values, text_of):
        part, owner = values[start:end], text_of[start:end]
        kind = KIND[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = (kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(edge)
        first, last = at[:-1], at[1:]
        word = kind[first] > 0
        first, last = first[word], last[word]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((FOLD[part] + np.uint64(1)) * POWERS[:len(part)], out=total[1:])
        own = (total[last] - total[first]) * INVERSES[first]
        hashes, whose = np.append(before[0], own), np.append(before[1], owner[first])
        before = hashes[-1:], whose[-1:]
        pair = whose[1:] == whose[:-1]
        both = (hashes[:-1] * np.uint64(FACTOR) + hashes[1:])[pair]
        mixed = np.concatenate([own, both])
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(np.concatenate([owner[first], whose[1:][pair]]))
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass(frozen=True)
class QualityModel:
    """A weight for each bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Likelihood, from 0 to 1, that each text is good; a null or empty text has the bias only."""
        values, offsets = flat_bytes(texts)
        out = np.zeros(len(texts))
        for a, b in spans_of(offsets, 4 * PIECE):
            bucket, owner = features(values[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            out[a:b] = np.bincount(owner, self.weights[bucket], b - a) / np.maximum(np.bincount(owner, minlength=b - a), 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 5, alpha: float = 2.0, beta: float = 1.0,
         l1: float = 0.002, l2: float = 0.01, seed: int = 1) -> QualityModel:
    """Follow the regularised leader over (buckets, shares, label) rows, in a shuffled order each pass."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            bucket, share, label = rows[k]
            i, x = np.append(bucket, size), np.append(share * SHARE_SCALE, 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(size + 1))
    return QualityModel(np.rint(w[:-1] * SHARE_SCALE / STEP) * STEP, float(w[-1]))


#: Shares of features in a text are small; learning works on this many times the share.
SHARE_SCALE = 30.0
#: Weights are whole multiples of this. So their sums are exact, in whatever order and with whatever other texts they are added.
STEP = 2.0**-20


def fit(documents: DataFrame, labels: DataFrame, sample: int = 6000, sample_bytes: int = 1 << 28) -> QualityModel:
    """Learn from `documents` (`doc_id`, `text`) and their `labels` (`doc_id`, `label` 0 or 1).

    The `sample` labels with the smallest hash of their id are used; null labels are left out. Only
    the distinct features of those texts reach the driver, in the same order and up to `sample_bytes` together, which
    matters when texts are as long as books. Without rows every text scores 0.5.
    """
    chosen = labels.where("label in (0, 1)").select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for i in range(len(texts)):
            bucket, _ = features(*flat_bytes(texts.slice(i, 1)))
            distinct, n = np.unique(bucket, return_counts=True)
            out.append({"buckets": distinct.astype("<i4").tobytes(), "shares": (n / max(1, n.sum())).astype("<f4").tobytes()})
        return pa.array(out, pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))

    found = written(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", counted("text").alias("x")), "sample-features")
    so_far = F.sum(F.length("x.buckets") + F.length("x.shares")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("x")))  # over `sample` rows
    within = found.select("doc_id", "label", F.xxhash64("x").alias("h"), so_far.alias("so_far")).where(F.col("so_far") <= sample_bytes).drop("so_far")
    rows = found.withColumn("h", F.xxhash64("x")).join(F.broadcast(within), ["doc_id", "label", "h"], "left_semi").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["x"]["buckets"]))
    return ftrl([(np.frombuffer(r["x"]["buckets"], "<i4"), np.frombuffer(r["x"]["shares"], "<f4"), r["label"]) for r in rows])


def scores(model: QualityModel, texts: Column) -> Column:
    """Score of each text, from 0 to 1; never null."""
    @F.arrow_udf("double")
    def of(values: pa.Array) -> pa.Array:
        return pa.array(model.score(values))

    return of(texts)
