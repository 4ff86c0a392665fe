"""Near-duplicate vectors, found by hashing random projections to the E8 lattice.

Vectors that point the same way fall into the same or a neighbouring cell of the densest
lattice in eight dimensions, in at least one of several random projections.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.llm import graph
from newsclass.llm.work import group_starts, whole_groups, written

#: The 240 steps from a lattice point to its nearest neighbours.
STEPS = np.array([[(s if k == i else t if k == j else 0) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
                 + [x for x in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers: integers, or all halves, with an even sum."""
    def even(y):
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(1) % 2)
        off = (y - r)[odd]
        worst = np.abs(off).argmax(1)
        r[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return r

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(units: np.ndarray, table: int, neighbours: int = 2, scale: float = 6.0) -> np.ndarray:
    """Hashes of each unit vector's own cell and its nearest `neighbours` cells in one projection."""
    size = units.shape[1]
    random = np.random.default_rng([table, size])
    basis, _ = np.linalg.qr(random.standard_normal((max(size, 8), 8)))
    at = units @ basis[:size] * (scale * np.sqrt(size / 64)) + random.random(8)
    own = nearest_point(at)
    nearest = np.argpartition(-((at - own) @ STEPS.T), neighbours, 1)[:, :neighbours]
    points = np.concatenate([own[:, None], own[:, None] + STEPS[nearest]], 1)
    code = (points * 2).astype(np.int64).astype(np.uint64)
    out = np.full(code.shape[:2], table, np.uint64)
    for k in range(8):
        out = (out ^ code[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _units(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of vectors of the same length, and these scaled to length 1, in double precision."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        x = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n).astype(np.float64)
        yield rows, x / np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(1, keepdims=True)


def _cells(tables: int, neighbours: int, scale: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _units(batch["vector"]):
                for start in range(0, len(rows), 512):
                    found = np.concatenate([cells(x[start:start + 512], t, neighbours, scale) for t in range(tables)], 1)
                    n, width = found.shape
                    picked = batch.take(pa.array(np.repeat(rows[start:start + 512], width)))
                    every = pa.ListArray.from_arrays(pa.array(np.arange(n * width + 1, dtype=np.int32) * width), pa.array(np.repeat(found, width, 0).ravel()))
                    yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(found.ravel()), every], names=[*batch.schema.names, "cell", "cells"])
    return of


def _first_met(a: np.ndarray, b: np.ndarray, cell: int, every: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (a, b) that share no cell smaller than `cell`. `every` has the cells of each row, `width` for each table."""
    for first in range(0, every.shape[1], width):
        for p, q in product(range(first, first + width), repeat=2):
            own = every[a, p]
            new = (own >= cell) | (own != every[b, q])
            a, b = a[new], b[new]
    return a, b


def _similar(least: float, width: int):
    """Compare the vectors of each cell. Every pair counts in one cell only, the smallest that both are in.

    For each vector with similar ones: one that it is connected with, and the copies of the similar ones.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "lo", "hi"]):
            starts = group_starts(table, ["bucket", "lo", "hi"])
            ids, part, lo, hi, cell, copies = (table[c].to_numpy() for c in ("vec_id", "part", "lo", "hi", "cell", "copies"))
            vectors, every = table["vector"].combine_chunks(), table["cells"].combine_chunks()
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a < 2:
                    continue
                ((_, x),) = _units(vectors.slice(a, b - a))
                near = np.triu(x @ x.T >= least, 1)
                if lo[a] != hi[a]:
                    near &= part[a:b, None] != part[None, a:b]
                i, j = np.nonzero(near)
                if len(i):
                    i, j = _first_met(i, j, cell[a], every.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1), width)
                    others = np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a)
                    some = np.flatnonzero(others)
                    out.append((ids[a:b][some], ids[a:b][graph.forest(b - a, i, j)[some]], others[some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], names=["a", "b", "others"])
    return compare


def near_duplicates(vectors: DataFrame, least: float = 0.93, tables: int = 8, neighbours: int = 2, scale: float = 6.0) -> DataFrame:
    """(`vec_id`, `n_links`, `component_id`) for every row of `vectors` (`vec_id`, `embedding`, `label`).

    Vectors of the same label are linked if their cosine, in double precision, is at least `least`.
    `n_links` counts the other rows linked directly; `component_id` is the smallest id reachable. A
    vector that is null, empty, zero or has a null or non-finite component, or has no label, links with nothing.
    A vector whose rows all lack an id has no links and no component.

    Equal vectors are compared once, and others only inside lattice cells, in blocks; no pairs are emitted. A larger
    `scale` makes smaller cells, so fewer comparisons, and needs more `tables`. Of random pairs in 64 dimensions with a
    cosine of 0.93, 99.98 % meet with the defaults, and 1.4 % of unrelated ones; 99.2 % and 0.3 % with a scale of 8 and 12 tables.
    """
    sound = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                   " and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "label", F.expr("transform(embedding, x -> double(x))").alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    distinct = written(rows.where("sound").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                       .where("vec_id is not null"), "distinct-vectors")

    filed = distinct.select("vec_id", "label", "copies", "vector").mapInArrow(
        _cells(tables, neighbours, scale), "vec_id long, label int, copies long, vector array<double>, cell long, cells array<long>")
    bucketed = written(filed.withColumn("bucket", F.xxhash64("label", F.size("vector"), "cell")).drop("label"), "cells")
    columns = ["bucket", "lo", "hi", "part", "vec_id", "copies", "vector", "cell", "cells"]
    links = written(graph.in_blocks(bucketed, "bucket", F.col("vec_id"), 2048).select(columns)
                    .mapInArrow(_similar(least, neighbours + 1), "a long, b long, others long"), "similar-vectors")
    roots = written(graph.connected_components(links), "vector-groups")
    counts = links.groupBy("a").agg(F.sum("others").alias("others"))
    known = distinct.join(roots, F.col("vec_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "vec_id"))
    smallest = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = written(known.join(smallest, "root").join(counts, F.col("vec_id") == F.col("a"), "left")
                    .select("label", "vector", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "vector-links")
    linked = rows.where("sound").join(found, ["label", "vector"], "left")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).union(alone)
