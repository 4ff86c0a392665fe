"""Steps that the corpus operators share: reading, intermediate tables, flat text bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsclass.sources.storage import run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the cluster's shared folder.

    Later plans read the table, so a lost executor never makes them repeat the work
    above it, and Spark knows its size when it picks a join. The shuffle files of the
    write are freed when it ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins (and the last ends).
    A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if values is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(values, np.uint8)[at[0]:at[-1]], at - at[0]


def spans_of(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most `limit` bytes together, one text at least."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        yield first, (last := max(last, first + 1))
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal `keys` come in one table.
    Holds one batch and one group at a time."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        changed = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(rest) and rest[-1][key][-1].as_py() != values[0]
        cuts = np.flatnonzero(changed)
        if len(cuts) == 0:
            rest.append(table)
            continue
        if done := [*rest, table.slice(0, cuts[-1])]:
            yield pa.concat_tables(done).combine_chunks()
        rest = [table.slice(cuts[-1])]
    if rest:
        yield pa.concat_tables(rest).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal `keys` begins, and the number of rows at the end."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), table.num_rows)
