"""SimHash near-duplicates, found with covering locality-sensitive hashing.

A fingerprint has a bit for each of 64 positions, set where most of a text's word shingles
have it set. Texts whose fingerprints differ in a few bits are near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsclass.llm import graph
from newsclass.llm.work import group_starts, whole_groups, written

BITS = 64
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 where it has no word.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.
    A text of fewer than `words` words is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, n, CHUNK):
        hashes = np.fromiter((digest(b" ".join(tokens[i:i + words]), SEED) for i in range(first, min(n, first + CHUNK))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(texts: Column, words: int = 4) -> Column:
    """Signed 64-bit fingerprints of a text column; never null."""
    @F.arrow_udf("long")
    def of(values: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x.as_py(), words) for x in values), pa.int64())

    return of(texts)


def covering_masks(distance: int, seed: int = 7) -> list[int]:
    """Signed bit masks such that any `distance` bits are all outside at least one of them.

    Each bit position gets a random non-zero vector of distance + 1 bits; mask v keeps the positions
    whose vector has an odd product with v. Up to `distance` vectors never span the whole
    space, so some v is orthogonal to all of them: the mask that leaves those bits out.
    """
    vectors = np.random.default_rng(seed).integers(1, 2 ** (distance + 1), BITS)
    masks = [sum(1 << i for i, x in enumerate(vectors) if (int(x) & v).bit_count() & 1) for v in range(1, 2 ** (distance + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _links(distance: int):
    """Within each group of rows that agree on a mask, links that connect what lies within `distance`."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "lo", "hi"]):
            starts = group_starts(table, ["bucket", "lo", "hi"])
            prints, part = table["fp"].to_numpy(), table["part"].to_numpy()
            cross = table["lo"].to_numpy() != table["hi"].to_numpy()
            ends = np.repeat(starts[1:], np.diff(starts))
            labels, at, step = np.arange(len(prints)), np.arange(len(prints)), 1
            while len(at := at[at + step < ends[at]]):
                near = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
                near &= ~cross[at] | (part[at] != part[at + step])
                labels = graph.forest(len(prints), at[near], at[near] + step, labels)
                step += 1
            linked = np.flatnonzero(labels != np.arange(len(prints)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], names=["a", "b"])
    return find


def near_duplicates(documents: DataFrame, distance: int = 4, words: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(`doc_id`, `fp`, `component_id`) for every row of `documents`.

    Documents whose fingerprints differ in at most `distance` bits are linked; `component_id` is
    the smallest id reachable over links. Null, empty and blank texts have fingerprint 0
    and link like any other; repeated rows stay repeated; other columns are ignored. A null id is never the
    smallest, so a group of rows without ids has a null `component_id`.

    Only distinct fingerprints are compared, so a text copied a million times costs one row.
    """
    prints = written(documents.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), words).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    masks = F.array(*(F.lit(m).cast("long") for m in covering_masks(distance)))
    keyed = (distinct.select("fp", F.posexplode(masks).alias("mask_no", "mask"))
             .select("fp", F.xxhash64("mask_no", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket")))
    dealt = graph.in_blocks(keyed, "bucket", F.col("fp")).select("bucket", "lo", "hi", "part", "fp")
    links = dealt.mapInArrow(_links(distance), "a long, b long")
    groups = graph.connected_components(links)
    rooted = written(distinct.join(groups, F.col("fp") == F.col("node"), "left")
                     .select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
