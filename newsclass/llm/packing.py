"""Token sequences of a fixed length, packed from whole documents.

Tokenised documents are cut only where they are longer than a sequence. Short pieces share
sequences, chosen by best fit in rounds: each group of pieces is packed on its own, nearly
full sequences leave, and what is left of several groups meets in the next round as
items that are packed again.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsclass.llm.work import flat_bytes, written

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Words of small Latin letters only: the tokenizer neither changes nor splits them before it merges.
PLAIN = "^[a-zß-öø-ÿ]+$"


class WordTokenizer:
    """Token ids of many texts at once, equal to encoding each text by itself.

    White space always ends a token, and so does a letter before a full stop or comma. So each
    distinct word of a batch is encoded once and its ids are copied to where it occurs.
    `definition` is the JSON text of a tokenizer whose pre-tokens never span white space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # byte-level vocabularies write bytes that aren't printable as characters from 256 on
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.byte_names = dict(zip((b for b in range(256) if b not in printable), range(256, 512), strict=False))

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's begin."""
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        model, ids = self.tokenizer.model, [None] * len(words)
        texts = words.to_pylist()
        for i in np.flatnonzero(plain):
            word = texts[i]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.byte_names)
            ids[i] = [t.id for t in model.tokenize(word)]
        rest = np.flatnonzero(~plain)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False), strict=True):
            ids[i] = e.ids
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum([len(x) for x in ids], out=starts[1:])
        return np.fromiter((x for one in ids for x in one), "<u4", starts[-1]), starts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin. A null text has none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        spelled = split.flatten()
        coded = pc.ascii_lower(spelled)
        if pc.any(control := pc.match_substring(spelled, "<|")).as_py():  # control tokens have one spelling only
            coded = pc.if_else(control, spelled, coded)
        coded = coded.dictionary_encode()
        words = coded.dictionary
        ends = pc.match_substring_regex(words, "[a-z][.,]$")
        stems = pc.if_else(ends, pc.utf8_slice_codeunits(words, 0, -1), words)
        last = pc.if_else(ends, pc.utf8_slice_codeunits(words, -1, None), "")
        parts = pa.concat_arrays([stems, last]).dictionary_encode()
        flat, starts = self.words(parts.dictionary)
        stem, end = np.split(parts.indices.to_numpy(), 2)
        # ids of each distinct word: its stem's, then its last mark's
        flat, starts = _gather(flat, starts, np.stack([stem, end], 1).ravel())
        starts = starts[::2]
        where = coded.indices.to_numpy()
        flat, at = _gather(flat, starts, where)
        return flat, at[split.offsets.to_numpy() - split.offsets[0].as_py()]


def _gather(flat: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices `which` of `flat`, one after another, and where each begins."""
    sizes = (starts[1:] - starts[:-1])[which]
    at = np.zeros(len(which) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    index = np.repeat((starts[which] - at[:-1]).astype(np.int32), sizes)
    index += np.arange(at[-1], dtype=np.int32)
    return flat[index], at


def pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
           batch_bytes: int = 1 << 23) -> DataFrame:
    """(`doc_id`, `piece`, `start`, `length`, `tokens`) of every document.

    `tokens` holds little-endian unsigned 32-bit ids and ends with id 0 at the end of the document.
    Documents of more than `capacity` tokens are cut into pieces of that size; the last may be
    shorter. A null or empty text has the end mark only. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        for ids, texts in _by_size(batches, batch_bytes):
            flat, at = tokenizer.encode(texts)
            sizes = np.diff(at) + 1
            flat = np.insert(flat, at[1:], END_OF_DOCUMENT)
            n = -(-sizes // capacity)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(np.repeat(sizes, n) - start, capacity)
            offsets = np.append(0, np.cumsum(length)) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(flat.astype("<u4"))])
            out = pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(np.arange(len(sizes)), n))), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), tokens.cast(pa.binary())],
                                             names=["doc_id", "piece", "start", "length", "tokens"])
            yield from (out.slice(i, 4096) for i in range(0, out.num_rows, 4096))
            del ids, texts, flat, tokens, out
            pa.default_memory_pool().release_unused()  # workers stay for later tasks of any kind

    kind = documents.schema[doc_id].dataType.simpleString()
    return (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, tokens binary"))


def _by_size(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts in runs of about `limit` bytes: more words are known twice in larger runs."""
    held, size = [], 0
    for batch in batches:
        _, at = flat_bytes(batch.column(1))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit - size, "right")) - 1)
            held.append(batch.slice(first, last - first))
            size += int(at[last] - at[first])
            first = last
            if size >= limit * 0.9:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(held).combine_chunks()
    return tuple(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still takes it."""
    bins, room, free = np.zeros(len(lengths), np.int64), [], {}
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        at = bisect_left(room, size)
        if at == len(room):
            bin_, left = made, capacity - size
            made += 1
        else:
            left = room[at]
            bin_ = free[left].pop()
            if not free[left]:
                del free[left], room[at]
            left -= size
        bins[i] = bin_
        if left:
            if left not in free:
                free[left] = []
                insort(room, left)
            free[left].append(bin_)
    return bins


def pack(items: DataFrame, capacity: int = CAPACITY, nearly_full: float = 0.999, group_items: int = 500_000,
         fan_in: int = 8) -> DataFrame:
    """`items` with `sequence_id` and `offset`, in as few sequences of `capacity` as best fit finds.

    `items` has `doc_id`, `piece` and `length`; other columns are kept. The first round packs groups
    of about `group_items` / `fan_in` items. Sequences filled to `nearly_full` leave; the others meet
    as single items in groups `fan_in` times as wide, until one group is left or all groups are full
    tasks, whose leftovers no longer matter. A task holds about `group_items` lengths.
    """
    items = written(items.withColumn("item", F.monotonically_increasing_id()), "pieces")
    least = int(capacity * nearly_full)

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "item"], ascending=[False, True], kind="stable").reset_index(drop=True)
        group["bin"] = best_fit(group["size"].to_numpy(), capacity)
        group = group.sort_values("bin", kind="stable")
        group["into"] = group.groupby("bin")["item"].transform("first")
        group["at"] = group.groupby("bin")["size"].cumsum() - group["size"]
        group["fill"] = group.groupby("bin")["size"].transform("sum")
        return group[["item", "into", "at", "fill"]]

    level = items.where(F.col("length") < capacity).select("item", F.col("length").alias("size"))
    groups = max(1, -(-level.count() * fan_in // group_items))
    placed = level.select("item", F.col("item").alias("into"), F.lit(0).cast("long").alias("at"))
    while True:
        moved = written(level.groupBy(F.pmod(F.xxhash64(F.lit(groups), "item"), F.lit(groups)).alias("g"))
                        .applyInPandas(packed, "item long, into long, at long, fill long"), "packed")
        step = moved.select(F.col("item").alias("old"), F.col("into").alias("new"), F.col("at").alias("shift"))
        placed = (placed.join(step, F.col("into") == F.col("old"), "left")
                  .select("item", F.coalesce("new", "into").alias("into"), (F.col("at") + F.coalesce("shift", F.lit(0))).alias("at")))
        if groups == 1:
            break
        level = moved.where((F.col("fill") < least) & (F.col("item") == F.col("into"))).select("item", F.col("fill").alias("size"))
        left = level.count()
        narrower = max(1, -(-groups // fan_in), -(-left // group_items))
        if narrower >= groups:
            break
        groups = narrower
    return (items.join(written(placed, "placed"), "item", "left").withColumn("sequence_id", F.coalesce("into", "item"))
            .withColumn("offset", F.coalesce("at", F.lit(0))).drop("item", "into", "at"))


def sequences(packed: DataFrame) -> DataFrame:
    """(`sequence_id`, `length`, `tokens`, `doc_ids`): each sequence's ids in place, as training reads them."""
    part = F.sort_array(F.collect_list(F.struct("offset", "length", "tokens", "doc_id")))
    return (packed.groupBy("sequence_id").agg(part.alias("parts"), F.sum("length").alias("length"))
            .select("sequence_id", "length",
                    F.expr("aggregate(parts, cast('' as binary), (all, x) -> concat(all, x.tokens))").alias("tokens"),
                    F.col("parts.doc_id").alias("doc_ids")))
