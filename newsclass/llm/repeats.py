"""Removal of passages that occur more than once, to the byte.

Strings are ranked at growing lengths, and positions leave as soon as their string is unique. Ranks
are fingerprints, so equal strings have equal ranks wherever they are. Strings count as repeated only if
two fingerprints agree, of 96 bits and more together, so that trillions of strings don't collide:

1. Every window of `LENGTH` bytes holds an anchor, the 32-byte string in it with the smallest
   fingerprint. Equal windows have equal anchors in the same place, so anchors, about 3 % of all positions, stand for
   all windows. Spark sorts (rank, position) pairs of anchors; unique anchors end here. Anchors that have different
   surroundings within one batch of texts are dealt out by these, so a frequent one is spread over the tasks.
2. The run of windows that share an anchor is one longer string. Where that was seen before, all of its
   windows were.
3. The other windows around repeated anchors, at the edges of repeated passages, are ranked at
   their full length, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.llm.work import flat_bytes, written

LENGTH = 100
ANCHOR = 32
PIECE = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
SECOND_FACTOR = 0xC2B2AE3D27D4EB4F
MIX = np.uint64(0xD6E8FEB86659FD93)
ROWS = 1 << 16
#: Different texts under one id begin at different multiples of this, so that their places never meet.
SPACE = 1 << 40


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(FACTOR), _powers(pow(FACTOR, -1, 1 << 64))
SECOND_POWERS, SECOND_INVERSES = _powers(SECOND_FACTOR), _powers(pow(SECOND_FACTOR, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _sums(text: np.ndarray, powers: np.ndarray = POWERS) -> np.ndarray:
    """Prefix sums from which the fingerprint of any part follows."""
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * powers[:len(text)], out=out[1:])
    return out


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` adjacent values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def _anchors(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor's rank, rank of all its windows together, first window, number of windows)."""
    for begin in range(0, len(text) - LENGTH + 1, PIECE):  # an anchor's windows may be cut in two here
        part = text[begin:begin + PIECE + LENGTH - 1].astype(np.uint64)
        sums = _sums(part)
        grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[:len(part) - ANCHOR + 1])
        place = np.uint64((1 << 20) - 1)
        at = (_window_minima((grams & ~place) | np.arange(len(grams), dtype=np.uint64), LENGTH - ANCHOR + 1) & place).astype(np.int64)
        edges = np.append(np.flatnonzero(np.append(True, at[1:] != at[:-1])), len(at))
        first, n = edges[:-1], np.diff(edges)
        whole = _mixed((sums[first + n - 1 + LENGTH] - sums[first]) * INVERSES[first] + n.astype(np.uint64) * MIX)
        yield grams[at[first]], whole, first + begin, n


def _windows(text: np.ndarray, first: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(rank, second fingerprint, first byte) of the windows that begin in the given runs."""
    starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    starts.sort()
    for begin in range(0, len(text), PIECE):
        own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, begin + PIECE)] - begin
        if len(own):
            part = text[begin:begin + PIECE + LENGTH - 1].astype(np.uint64)
            one, two = _sums(part), _sums(part, SECOND_POWERS)
            second = _mixed((two[own + LENGTH] - two[own]) * SECOND_INVERSES[own]) >> np.uint64(32)
            yield _mixed((one[own + LENGTH] - one[own]) * INVERSES[own]), second.astype(np.uint32).view(np.int32), own + begin


def _later(rank: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal rank begins earlier in these rows. So a string that is everywhere leaves each
    task once."""
    order = np.lexsort((start, doc_id, rank))
    new = np.append(True, rank[order][1:] != rank[order][:-1])
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(rank), bool)
    out[order] = ~new & ((doc_id[order] != doc_id[lead]) | (start[order] != start[lead]))
    return out


def _several(gram: np.ndarray, whole: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether an anchor has different surroundings in these rows, and the rows with the smallest and the
    largest for each such anchor. So an anchor that is everywhere isn't sorted by one task."""
    rows = np.flatnonzero(among)
    order = rows[np.lexsort((whole[rows], gram[rows]))]
    first = np.flatnonzero(np.append(True, gram[order][1:] != gram[order][:-1])[:len(order)])
    last = np.append(first[1:], len(order))[:len(first)] - 1
    differ = whole[order[first]] != whole[order[last]]
    out = np.zeros(len(gram), bool)
    out[order] = np.repeat(differ, last - first + 1)
    return out, order[first[differ]], order[last[differ]]


def _emit(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    arrays = {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()}
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in arrays.items()})
    yield from (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS))


def _rank_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, at = flat_bytes(batch["text"])
        ids, base = batch["doc_id"].to_numpy(), batch["base"].to_numpy()
        found = [(gram, whole, start + base[i], n, np.full(len(n), ids[i]))
                 for i in np.flatnonzero(np.diff(at) >= LENGTH) for gram, whole, start, n in _anchors(values[at[i]:at[i + 1]])]
        if found:
            gram, whole, start, n, doc_id = map(np.concatenate, zip(*found, strict=True))
            seen = _later(whole, doc_id, start)
            several, least, most = _several(gram, whole, ~seen)
            # Two rows of each such anchor, without windows, tell the other tasks that it has several surroundings.
            tell = np.concatenate([least, most])
            columns = {"whole": whole, "doc_id": doc_id, "start": start, "n": n.astype(np.int32), "seen": seen, "several": several}
            told = {k: v[tell] for k, v in columns.items()} | {"n": np.zeros(len(tell), np.int32), "gram": gram[tell]}
            gram[several] = _mixed(gram[several] ^ whole[several])  # only equal surroundings have to meet
            gram[seen] = _mixed(np.arange(seen.sum(), dtype=np.uint64) + whole[seen])  # nothing more to compare: deal out evenly
            columns["gram"] = gram
            yield from _emit({k: np.concatenate([v, told[k]]) for k, v in columns.items()})


def _rank_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, at = flat_bytes(batch["text"])
        ids, base, runs = batch["doc_id"].to_numpy(), batch["base"].to_numpy(), batch["runs"]
        found = []
        for i in range(batch.num_rows):
            run = runs[i].values
            for rank, second, start in _windows(values[at[i]:at[i + 1]], run.field("start").to_numpy(), run.field("n").to_numpy().astype(np.int64)):
                found.append((rank, second, start + base[i], np.full(len(rank), ids[i])))
        if found:
            rank, second, start, doc_id = map(np.concatenate, zip(*found, strict=True))
            seen = _later(rank, doc_id, start)
            rank[seen] = _mixed(np.arange(seen.sum(), dtype=np.uint64) + rank[seen])
            yield from _emit({"rank": rank, "second": second, "doc_id": doc_id, "start": start, "seen": seen})


def _kept(text: bytes, first: np.ndarray, n: np.ndarray) -> tuple[bytes, int]:
    """The bytes that no repeated window covers, and the number of runs removed."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, np.minimum(first, len(text)), 1)
    np.add.at(change, np.minimum(first + n - 1 + LENGTH, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def without_repeats(documents: DataFrame) -> DataFrame:
    """(`doc_id`, `n_bytes`, `kept`, `n_spans`) for every row of `documents` (`doc_id`, `text`).

    `kept` holds the UTF-8 bytes of the text that lie in no string of 100 bytes that also starts
    earlier: in a document with a smaller id, or before in the same one. `n_spans` counts the runs removed.
    Null and short texts stay as they are. Rows that repeat both id and text all stay, as neither is earlier; different
    texts under one id are told apart, and one of them counts as the earlier. Null ids count as the largest.
    """
    digest = F.xxhash64("text")
    docs = documents.select(F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.pmod(digest, F.lit(1 << 62)) + (1 << 62)).cast("long").alias("doc_id"), "text")
    shared = written(docs.groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).where("a <> b").select(F.col("doc_id").alias("shared_id")), "shared-ids")
    base = F.when(F.col("shared_id").isNotNull(), F.pmod(digest, F.lit(1 << 23)) * SPACE).otherwise(0).cast("long")
    docs = docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select("own_id", "doc_id", base.alias("base"), "text")
    anchors = docs.select("doc_id", "base", "text").mapInArrow(_rank_anchors, "whole long, doc_id long, start long, n int, seen boolean, several boolean, gram long")
    runs = written(
        anchors.repartition("gram").sortWithinPartitions("gram", "whole", "doc_id", "start")  # one order serves both windows
        .selectExpr("*", "several or min(whole) over (partition by gram) <> max(whole) over (partition by gram) as differ")
        .selectExpr("*", "seen or rank() over (partition by gram, whole order by doc_id, start) > 1 as again")
        .where("n > 0 and (again or differ)").select("doc_id", "start", "n", "again"), "repeated-runs")

    def by_document(rows: DataFrame) -> DataFrame:
        place = F.col("start") % SPACE
        return (rows.select("doc_id", (F.col("start") - place).alias("base"), place.alias("start"), "n")
                .groupBy("doc_id", "base").agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    edges = (docs.select("doc_id", "base", "text").join(by_document(runs.where("not again")), ["doc_id", "base"]).select("doc_id", "base", "text", "runs")
             .mapInArrow(_rank_windows, "rank long, second int, doc_id long, start long, seen boolean"))
    windows = written(edges.selectExpr("*", "seen or rank() over (partition by rank, second order by doc_id, start) > 1 as again")
                      .where("again").select("doc_id", "start", F.lit(1).alias("n")), "repeated-windows")
    repeated = by_document(runs.where("again").select("doc_id", "start", "n").union(windows))

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = (text.as_py() or "").encode()
            kept, n = (data, 0) if own.values is None else _kept(data, own.values.field("start").to_numpy(), own.values.field("n").to_numpy().astype(np.int64))
            out.append({"kept": kept, "n_spans": n})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))

    return (docs.join(repeated, ["doc_id", "base"], "left").select("own_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), cut("text", "runs").alias("cut"))
            .select(F.col("own_id").alias("doc_id"), "n_bytes", "cut.kept", "cut.n_spans"))
