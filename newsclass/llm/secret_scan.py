"""Secrets in texts: known key shapes, and strings that a primed compressor finds new.

Code, prose and identifiers compress well once a compressor has seen the text around them
and the usual identifiers. A key or password does not: it adds almost its own length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known shapes, in the order in which spans with the same start are listed: the pattern,
#: the group whose length counts, and its least length. Letter case is free in key names only.
SHAPES = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = (*(kind for kind, *_ in SHAPES), "novel")

#: A word that announces a credential.
SENSITIVE = re.compile(r"(?ai:pass(?:word|wd|phrase)|pwd|secret|token|credential|api[_ -]?key|private[_ -]?key|access[_ -]?key|bearer|authorization)")
#: A string that is long enough for a key, and the padding that may follow. Any other `=` ends a name.
LONG = re.compile(r"[A-Za-z0-9+/_~-]{16,}")
PADDING = re.compile(r"(?:={1,2}(?![A-Za-z0-9+/_=~-]))?")
LEAST = 16
#: What every text with a secret holds: a known shape, or a sensitive word with a long string anywhere after it. RE2, which Arrow uses, has no
#: ASCII flag, so a few other letters match too. How near the string is doesn't count here: with that, RE2 is slow on texts full of such words.
HINT = "|".join([*(pattern.pattern for _, pattern, *_ in SHAPES), f"{SENSITIVE.pattern}(?s:.*){LONG.pattern}"]).replace("(?ai:", "(?i:")
#: Characters between a sensitive word and a string that still belongs to it.
NEAR = 24
#: Characters on either side that a compressor knows before it sees a string.
AROUND = 1024

#: Words that code, configuration and prose often use.
IDENTIFIERS = (
    "access account address admin apikey application argument array authorization base64 bearer boolean buffer callback "
    "certificate class client config configuration connection const content context credential database default "
    "description development document element encoding endpoint environment exception export false filename function "
    "generate handler header hostname https identifier import index instance integer interface license localhost "
    "message method module namespace null object option package parameter password path private production property "
    "protocol provider public query reference request resource response return schema secret server service session "
    "settings source static status string struct template timeout timestamp token true undefined update username "
    "value variable version window "
    "accept action allow anonymous append asynchronous attribute authority available backward behaviour between block cache change channel "
    "character check child collection color command comment common compatibility component computer control count create current "
    "custom decode delegate delete delimiter delta directory disable domain download early empty enable encrypt error event every "
    "exist expired extract failure feature field filter finish first flag force format fragment global group hash highlight hidden "
    "ignore implement information input internal invalid keyboard language layout length level library list load local lock machine "
    "make manager match maximum member memory minimum missing model move multiple network nested normal number offset operation "
    "order output overflow override owner package parent parse permission person plugin position prefix previous primary print "
    "process program project python quick raise range read recursive register release remote remove replace report repository "
    "require restore result review rule sample script search section select sequence share should signature simple single skip "
    "special specific split standard start state storage stream strict structure style support switch syntax system table target "
    "template temporary test text theme thread title together trust type undefined unique unsafe unsigned usage valid verify view "
    "visible warning which wildcard without worker write 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.int64())])


def surroundings(text: str, start: int, end: int) -> str:
    """The `AROUND` characters on either side of text[start:end], those after it first.
    Blanks take the place of its own copies, also of those that only begin or end there."""
    head, tail = text[start:min(end, start + AROUND)], text[max(start, end - AROUND):end]  # the whole string, unless it is long
    after = text[end:end + AROUND + len(head)].replace(head, " " * len(head))[:AROUND]
    before = text[max(0, start - AROUND - len(tail)):start].replace(tail, " " * len(tail))[-AROUND:]
    return f"{after}\n{before}"


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> int:
    """Bytes that text[start:end] adds to its surroundings when compressed.

    The compressor knows `identifiers` and `AROUND` characters on either side, without exact copies: a key that is repeated
    stays new. Usual strings add a few bytes however long they are, random ones of 16 characters 12 and more. What is
    known of a string doesn't hide the rest of it.
    """
    known = f"{identifiers}\n{surroundings(text, start, end)}".encode()
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False, dict_data=zstandard.ZstdCompressionDict(
        known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return len(compressor.compress(text[start:end].encode())) - len(compressor.compress(b""))


def triples(text: str) -> Iterator[str]:
    """All runs of three characters, in small case."""
    return (text[i:i + 3].lower() for i in range(len(text) - 2))


USUAL = frozenset(triples(IDENTIFIERS))


def is_name(text: str, start: int, end: int, most_usual: float = 0.4) -> bool:
    """Whether text[start:end] is made of words, which a compressor can't shorten when they are few.

    In every part of a name of `LEAST` characters, more than `most_usual` of the letter triples occur in the surroundings or in common
    words; in random strings about one in thirty does. So a key is found behind a known head.
    """
    near, width = set(triples(surroundings(text, start, end))), LEAST - 2
    flags, usual = deque(maxlen=width), 0
    for triple in triples(text[start:end]):
        if len(flags) == width:
            usual -= flags[0]
        flags.append(triple in USUAL or triple in near)
        usual += flags[-1]
        if len(flags) == width and usual <= most_usual * width:
            return False
    return True


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the long strings that follow a sensitive word, on its line or later ones.

    At most `NEAR` characters lie between the word, or the long string before, and each string.
    So all parts of a key in lines are found, and all values of a list.
    """
    words = [m.end() for m in SENSITIVE.finditer(text)]
    if not words:
        return
    at, reach = 0, -1
    for m in LONG.finditer(text):
        start, end = m.span()
        while at < len(words) and words[at] <= start:
            reach = words[at] + NEAR
            at += 1
        inside = words[at] if at < len(words) and words[at] <= end else None
        while at < len(words) and words[at] <= end:
            at += 1
        if start <= reach:
            yield start, end
        elif inside is None:
            continue
        else:  # a name or path that goes on after the word
            start = end - len(text[inside:end].lstrip("_~/+-"))
            if end - start >= LEAST:
                yield start, end
        reach = end + NEAR


def copies(text: str, strings: set[str]) -> Iterator[tuple[int, int]]:
    """Spans of all places of `strings` in `text`, padding included. All have `LEAST` characters or more."""
    heads: dict[str, dict[int, set[str]]] = {}
    for string in strings:
        heads.setdefault(string[:LEAST], {}).setdefault(len(string), set()).add(string)
    for m in LONG.finditer(text) if heads else ():
        for at in range(m.start(), m.end() - LEAST + 1):
            for size, own in heads.get(text[at:at + LEAST], {}).items():
                if text[at:at + size] in own:
                    yield at, PADDING.match(text, at + size).end()


def scan(text: str | None, least_novelty: int = 12) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, novelty) of every secret in `text`, by start, then kind; code points, end exclusive.

    Matches of the known shapes are always reported. A long string near a sensitive word is new if
    it adds `least_novelty` bytes or more and isn't a name. All its copies, wherever they are,
    are reported as `novel` unless a known shape covers them. Texts and strings may have any length; memory
    grows with the text, by a few times its size.
    """
    if not text:
        return []
    found = sorted((m.start(), m.end(), kind) for kind, pattern, group, least in SHAPES
                   for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
    out = [(kind, start, end, novelty(text, start, end)) for start, end, kind in found]
    new: dict[str, bool] = {}
    for start, end in candidates(text):
        if not new.get(text[start:end]):
            new[text[start:end]] = novelty(text, start, end) >= least_novelty and not is_name(text, start, end)
    starts, ends = [start for start, *_ in found], list(accumulate((end for _, end, _ in found), max))
    done = 0
    for start, end in sorted(copies(text, {string for string, is_new in new.items() if is_new}), key=lambda x: (x[0], -x[1])):
        before = bisect_right(starts, start)
        if end > done and not (before and ends[before - 1] >= end):
            out.append(("novel", start, end, novelty(text, start, end)))
            done = end
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """`text` with every secret replaced by `mark`; overlapping ones by one mark."""
    out, done = [], 0
    for _, start, end, _ in scan(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def with_hints(texts: pa.Array) -> Iterator[tuple[str | None, bool | None]]:
    """Each text, and whether it may hold secrets. `scan` finds none in the others, but takes far longer to tell."""
    return zip((text.as_py() for text in texts), pc.match_substring_regex(texts, HINT).to_pylist(), strict=True)


def secrets(texts: Column) -> Column:
    """Array of (kind, start, end, novelty) for each text; empty for null and empty ones."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, novelty: long>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            found = (scan(text) if hinted else [] for text, hinted in with_hints(values))
            yield pa.array(([dict(zip(("kind", "start", "end", "novelty"), x, strict=True)) for x in spans] for spans in found), pa.list_(SPAN))

    return of(texts)


def redacted(texts: Column) -> Column:
    """Each text with its secrets replaced by a mark; null stays null."""
    @F.arrow_udf("string")
    def of(values: pa.Array) -> pa.Array:
        return pa.array((redact(text) if hinted else text for text, hinted in with_hints(values)), pa.string())

    return of(texts)
