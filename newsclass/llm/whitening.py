"""Whitening of vectors: their main components, uncorrelated and of equal variance.

The components are eigenvectors of the vectors' covariance. A polar decomposition of the covariance, shifted
by a number between its eigenvalues, tells the subspace of the larger ones from that of the smaller ones
(spectral divide and conquer, with QDWH iterations). Each part is split again until single components are left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.llm.work import written

#: Vector entries count in steps of one in so many.
STEPS = 256
#: Entries of more steps, of either sign, count as so many. So sums of any number of rows stay exact.
LARGEST = 1 << 40
EPSILON = np.finfo(np.float64).eps


def sign(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: 1 and -1 for its positive and negative eigenvalues.

    QDWH iteration: each step maps all eigenvalues by a rational function with the best weights for the
    interval that they lie in, so that six steps suffice for any matrix that isn't singular."""
    x, low, eye = a / np.linalg.norm(a), EPSILON / len(a), np.eye(len(a))
    for _ in range(12):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.concatenate([np.sqrt(r) * x, eye]))
        before, x = x, q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if np.linalg.norm(x - before) < 1e-10:
            break
    return x


def halves(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns, as many as the second value, span the larger eigenvalues of `a`.

    The shift is near the mean eigenvalue. Where it meets an eigenvalue, the parts aren't separate, and the next shift is tried."""
    mean, best = np.trace(a) / len(a), (np.inf, np.eye(len(a)), 1)
    spread = np.linalg.norm(a - mean * np.eye(len(a))) / np.sqrt(len(a))
    random = np.random.default_rng(len(a)).standard_normal(a.shape)
    for shift in (0, 0.31, -0.29, 0.63, -0.59, 0.13, -0.11):
        larger = (sign(a - (mean + shift * spread) * np.eye(len(a))) + np.eye(len(a))) / 2
        n = round(np.trace(larger))
        if 0 < n < len(a):
            basis, _ = np.linalg.qr(larger @ random)
            basis, _ = np.linalg.qr(np.concatenate([larger @ basis[:, :n], basis[:, n:] - larger @ basis[:, n:]], 1))
            mixed = np.linalg.norm(basis[:, :n].T @ a @ basis[:, n:])
            best = min(best, (mixed, basis, n), key=lambda x: x[0])
            if mixed <= 8 * len(a) * EPSILON * np.linalg.norm(a):
                break
    return best[1:]


def components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    mean = np.trace(a) / max(1, len(a))
    if len(a) < 2 or np.linalg.norm(a - mean * np.eye(len(a))) <= 4 * EPSILON * np.linalg.norm(a):  # every vector is one
        return np.diag(a)[:most], np.eye(len(a))[:, :most]
    basis, n = halves(a)
    values, vectors = [], []
    for part in (basis[:, :n], basis[:, n:]):
        if (open_ := most - sum(map(len, values))) > 0:
            inner = part.T @ a @ part
            e, v = components((inner + inner.T) / 2, open_)
            values.append(e)
            vectors.append(part @ v)
    found, axes = np.concatenate(values), np.concatenate(vectors, 1)
    order = np.argsort(-found, kind="stable")
    return found[order], axes[:, order]


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of vectors of the same length, and these as a matrix."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n)


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length: number and sums of the distinct ones, and the scaled components as columns."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers less their means. The whole part of a mean is taken off first, which is exact."""
        whole = [s // self.n for s in self.sums]
        return (x - np.array(whole, np.int64)) - np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector from the mean, times n squared; null beyond 63 bits."""
        wrapped = np.array([s % 2**64 for s in self.sums], np.uint64).view(np.int64)
        exact = ((x * np.int64(self.n) - wrapped) ** 2).sum(1)  # whole numbers wrap around, so a sum that fits is right
        return [int(e) if about < 2**63 else None for e, about in zip(exact, (self.centred(x) ** 2).sum(1) * float(self.n) ** 2, strict=True)]


Model = dict[int, Whitening]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of a task's vectors, by length and dimension."""
    n, sums = defaultdict(int), defaultdict(int)
    for batch in batches:
        for _, x in by_length(batch["x"]):
            n[x.shape[1]] += len(x)
            sums[x.shape[1]] += x.sum(0)
    for size, total in sums.items():
        yield pa.RecordBatch.from_pydict({"size": pa.array([size] * size, pa.int32()), "at": pa.array(range(size), pa.int32()),
                                          "n": pa.array([n[size]] * size, pa.int64()), "total": pa.array(total, pa.int64())})


def covariance(vectors: DataFrame, model: Model, of: Callable[[Whitening, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance, by length, of what `of` makes of each vector; its results have mean zero.

    Each task sums its products. Their rows are added up in a shuffle, so only one matrix a length reaches the driver."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for _, x in by_length(batch["x"]):
                y = of(model[x.shape[1]], x)
                found[x.shape[1]] = found.get(x.shape[1], 0) + y.T @ y
        yield from rows({(size, i): row for size, matrix in found.items() for i, row in enumerate(matrix)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for size, i, row in zip(*(batch[c].to_pylist() for c in ("size", "at")), (r.values.to_numpy() for r in batch["row"]), strict=True):
                found[size, i] = found.get((size, i), 0) + row
        yield from rows(found)

    def rows(found: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        if found:
            sizes, at = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict({"size": pa.array(sizes, pa.int32()), "at": pa.array(at, pa.int32()), "row": pa.array(list(found.values()), pa.list_(pa.float64()))})

    schema, out = "size int, at int, row array<double>", defaultdict(dict)
    for r in vectors.mapInArrow(products, schema).repartition("size", "at").mapInArrow(added, schema).collect():
        out[r["size"]][r["at"]] = np.array(r["row"]) / model[r["size"]].n
    return {size: np.array([found[i] for i in range(len(found))]) for size, found in out.items()}


def fit(vectors: DataFrame, most: int = 4) -> Model:
    """Learn from the distinct rows of `vectors` (`x`, an array of whole numbers) up to `most` components for each length.

    Directions in which vectors don't vary are no components. `identity_error` is measured on the vectors: how far the
    covariance of the whitened ones is from the identity."""
    fitted = written(vectors.select("x").where("size(x) > 0").distinct(), "fitted-vectors")
    found = (fitted.mapInArrow(_summed, "size int, at int, n long, total long").groupBy("size", "at")
             .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("size", "at").collect())
    sums, n = defaultdict(list), {}
    for r in found:
        sums[r["size"]].append(int(r["total"]))
        n[r["size"]] = r["n"]
    none = np.zeros((0, 0))
    model = {size: Whitening(n[size], total, none, none) for size, total in sums.items()}
    for size, v in covariance(fitted, model, Whitening.centred).items():
        e, axes = components((v + v.T) / 2, most)
        varied = e > len(v) * EPSILON * np.trace(v)
        model[size] = Whitening(n[size], sums[size], axes[:, varied] / np.sqrt(e[varied]), e[varied] / max(np.trace(v), 1e-300))
    for size, v in covariance(fitted, model, lambda m, x: m.centred(x) @ m.axes).items():
        m = model[size]
        model[size] = Whitening(m.n, m.sums, m.axes, m.explained, float(np.abs(v - np.eye(len(v))).max(initial=0)))
    return model


def whitened(vectors: DataFrame, most: int = 4) -> DataFrame:
    """(`vec_id`, `component`, `n`, `deviation`, `whitened`, `explained`, `identity_error`) for every row and component of
    `vectors` (`vec_id`, `embedding`).

    Rows whose vector is null or has a null or non-finite entry are left out, and so are empty vectors. Entries count in
    steps of 1/256. Components are learned from each distinct vector once, for each length of vector by itself, and
    numbered from 1 by falling variance. `explained` is a component's share of the variance. Rows that repeat all stay.
    If all vectors are equal, there is no component and no row.
    """
    sound = F.expr("embedding is not null and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    steps = F.expr(f"transform(embedding, v -> greatest(least(floor(double(v) * {STEPS}), {LARGEST}L), -{LARGEST}L))")
    rows = vectors.where(sound).select("vec_id", steps.alias("x"))
    model = fit(rows, most)
    row = pa.struct([("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    @F.arrow_udf("array<struct<component: int, n: long, deviation: long, whitened: double, explained: double, identity_error: double>>")
    def projected(x: pa.Array) -> pa.Array:
        out: list[list[tuple]] = [[] for _ in range(len(x))]
        for at, part in by_length(x):
            if m := model.get(part.shape[1]):
                for i, deviation, values in zip(at, m.deviations(part), (m.centred(part) @ m.axes).tolist(), strict=True):
                    out[i] = [(k + 1, m.n, deviation, v, float(m.explained[k]), m.identity_error) for k, v in enumerate(values)]
        return pa.array([[dict(zip(row.names, r, strict=True)) for r in rs] for rs in out], pa.list_(row))

    return rows.select("vec_id", F.inline(projected("x")))
