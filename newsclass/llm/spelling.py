"""Spelling variants: rare words that are one letter away from a much more common word.

Near words are found with a bit-sliced index. For each place and letter it has a set of bits, one for each word that has
the letter there. A word is looked up letter by letter: a few operations on whole sets follow, at once for all words,
which of them agree so far, and which agree but for one letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsclass.llm import graph
from newsclass.llm.work import group_starts, whole_groups, written

#: Counts that a task holds before it sends them on.
HELD = 1 << 18


def word_counts(documents: DataFrame, least_length: int = 6) -> DataFrame:
    """(`word`, `n`): how often each word of `least_length` letters and more occurs in the `text` of all documents.

    A word is a run of Latin letters, U+00C0 to U+00FF included; capitals A to Z count as small letters."""
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)  # in Latin-1, where each of these letters is a byte

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(map(re.Match.group, run.finditer((text.as_py() or "").encode("latin-1", "replace").lower())))
                if len(counts) > HELD:
                    yield flushed()
                    counts.clear()
        yield flushed()

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class BitIndex:
    """Sets of words as whole numbers: bit k stands for `words[k]`."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.lengths[len(word)] |= 1 << k
            for at, letter in enumerate(word):
                self.letters[at, letter] |= 1 << k

    def near(self, word: str, head: int = 0) -> tuple[int, int]:
        """The words that differ from `word` by one letter, inserted, deleted or replaced, and those that begin with its first `head` letters."""
        letters, lengths = self.letters, self.lengths
        equal, replaced, longer, shorter, same_head = self.all, 0, 0, 0, self.all
        for at, letter in enumerate(word):
            here = letters.get((at, letter), 0)
            shorter = shorter & letters.get((at - 1, letter), 0) | equal
            longer = (longer | equal) & letters.get((at + 1, letter), 0)
            replaced = replaced & here | equal & ~here
            equal &= here
            if at + 1 == head:
                same_head = equal
            if not (equal or replaced or longer or shorter):
                break
        size = len(word)
        return (replaced & lengths.get(size, 0) | (longer | equal) & lengths.get(size + 1, 0) | shorter & lengths.get(size - 1, 0)), same_head


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group its near words there: their number, and the most frequent one."""
    keys = ["bucket", "lo", "hi"]
    for table in whole_groups(batches, keys):
        starts = group_starts(table, keys)
        columns = {c: table[c].to_pylist() for c in ("word", "n", "least", "tail", "part")}
        split = (table["lo"].to_numpy() != table["hi"].to_numpy())[starts[:-1]]
        out = []
        for a, b, parts in zip(starts[:-1], starts[1:], split, strict=True):
            if b - a < 2:
                continue
            rows = sorted(zip(*(c[a:b] for c in columns.values()), strict=True), key=lambda r: (-r[1], r[0]))
            index = BitIndex([r[0] for r in rows])
            own = defaultdict(int)
            for k, r in enumerate(rows):
                own[r[4]] |= 1 << k
            for word, _, least, tail, part in rows:
                found, same_head = index.near(word, least // 2)
                found &= index.lengths[least] if len(word) > least else ~0
                found &= ~same_head if tail else ~0  # those meet by their heads
                found &= ~own[part] if parts else ~0
                if found:
                    first = rows[(found & -found).bit_length() - 1]
                    out.append((word, found.bit_count(), first[0], first[1]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)],
                                             names=["word", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(`word`, `n_near`, `form`, `form_n`): the number of near words of each row of `vocabulary` (`word`, `n`), and the most
    frequent of them (ties: the first in code-point order). Words without a near one are left out.

    One changed letter leaves the first or the last half of a word as it is. So words meet in groups with an equal half, for
    words of `least` letters and those with one more, and large groups are split (see `in_blocks`)."""
    least = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda m: m > 0))
    half = F.expr("if(tail, right(word, least - least div 2), left(word, least div 2))")
    filed = (vocabulary.select("word", "n", least.alias("least")).withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("bucket", F.xxhash64("least", "tail", half)))
    return (graph.in_blocks(written(filed, "word-halves"), "bucket", F.col("word")).select("bucket", "lo", "hi", "part", "word", "n", "least", "tail")
            .mapInArrow(_near, "word string, n_near long, form string, form_n long").groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """(`word`, `root`) for every row of `forms` (`word`, `form`): where its forms end. Each round doubles the steps."""
    found = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = found.select(F.col("word").alias("via"), F.col("root").alias("next"))
        found = written(found.join(on, F.col("root") == F.col("via"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(`word`, `form`, `root`, `n`, `n_near`, `form_n`) for every word of `documents` (`text`).

    Words have `least_length` letters and `least_count` occurrences, `n`, at least. Two words are near if one letter is
    inserted, deleted or replaced. `form` is the near word with most occurrences, if it has `ratio` times as many as the word
    or more, else null; `root` is where the forms of forms end, and the word itself if it has none. Null and empty
    texts have no words; ids and other columns don't matter.
    """
    vocabulary = written(word_counts(documents, least_length).where(F.col("n") >= least_count), "vocabulary")
    near = written(near_words(vocabulary), "near-words")
    known = vocabulary.join(near, "word", "left").withColumn("is_form", F.coalesce(F.col("form_n") >= F.col("n") * ratio, F.lit(False)))
    ends = roots(known.where("is_form"))
    return (known.join(ends, "word", "left")
            .select("word", F.when(F.col("is_form"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("form_n")).alias("form_n")))
