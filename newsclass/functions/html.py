"""Paragraph extraction from HTML pages with built-in string expressions.

A page becomes an array of its `<p>` elements, in document order, each with its
class tokens and its text, computed inside the row (no shuffle, no Python):

1. Comments and the content of `<script>`, `<style>`, `<title>` and `<textarea>` are
   removed (also when unclosed): they hold text, never elements.
2. The page is cut at every `<p` start tag (any case); piece k is paragraph k.
3. The class attribute is read from the start tag (quoted or not).
4. A paragraph ends at `</p>`, and at a start or end tag of an element that holds
   paragraphs (a block, list item or table part), the points where HTML closes an
   open `<p>`; the next `<p` always ends it. The end of an object or button around it does so too.
   Other tags, custom ones too, may sit inside.
5. Remaining tags are stripped, quoted attributes read as a whole. Character
   references are decoded from left to right, each once. White space is kept as is.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_CONTENT = (r"(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)"
               r"|<title\b.*?(</title\s*>|$)|<textarea\b.*?(</textarea\s*>|$)")
P_START = r"(?i)<p(?=[\s/>])"
CLASS_ATTR = r"""(?is)^(?:"[^"]*"|'[^']*'|[^>"'])*?\sclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
# Up to the end of a tag: a quoted attribute value may hold '>'. Quotes left open count as plain characters.
TAG_REST = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)"""
START_TAG = f"^{TAG_REST}"
TAG = f"<[a-zA-Z/!?]{TAG_REST}"

# Elements that hold paragraphs or can't be in one: their tags close an open paragraph.
STRUCTURE = ("address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol pre search "
             "section summary table tbody td tfoot th thead tr ul")
PARAGRAPH_END = r"(?is)(</p\s*>|</?(" + "|".join(STRUCTURE.split()) + r")(?=[\s/>])).*$"

# Elements that may sit in a paragraph, and close it if they end without having begun in it.
AROUND = "applet|button|marquee|object"
AROUND_TAG = rf"(?i)(?=</?(?:{AROUND})[\s/>])"
AROUND_END = rf"(?i)</(?:{AROUND})[\s/>]"

# Names of character references, from HTML's own list, and the code points that pages written for
# Windows mean by the numbers 128 to 159.
NAMES = {k: v for k, v in sorted(html5.items())}
OPEN_NAMES = sorted((k for k in NAMES if not k.endswith(";")), key=lambda k: (-len(k), k))
WINDOWS = {n: ord(c) for n in range(128, 160) if (c := bytes([n]).decode("cp1252", "ignore"))}
REFERENCE = rf"^(#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[a-zA-Z][a-zA-Z0-9]*;|{'|'.join(OPEN_NAMES)})"


def _hex2(x: Column) -> Column:
    return F.lpad(F.hex(x), 2, "0")


def code_point_char(cp: Column) -> Column:
    """The character of a Unicode code point, built from its UTF-8 bytes.

    Invalid code points (0, surrogates, above U+10FFFF) give U+FFFD.
    """
    bad = (cp <= 0) | (cp > 0x10FFFF) | ((cp >= 0xD800) & (cp <= 0xDFFF))
    c = F.when(bad, F.lit(0xFFFD)).otherwise(cp).cast("bigint")
    cont = lambda shift: _hex2(F.lit(0x80).bitwiseOR(F.shiftright(c, shift).bitwiseAND(F.lit(0x3F))))
    utf8 = (F.when(c < 0x80, _hex2(c))
            .when(c < 0x800, F.concat(_hex2(F.lit(0xC0).bitwiseOR(F.shiftright(c, 6))), cont(0)))
            .when(c < 0x10000, F.concat(_hex2(F.lit(0xE0).bitwiseOR(F.shiftright(c, 12))), cont(6), cont(0)))
            .otherwise(F.concat(_hex2(F.lit(0xF0).bitwiseOR(F.shiftright(c, 18))), cont(12), cont(6), cont(0))))
    return F.decode(F.unhex(utf8), "UTF-8")


def _constant_map(pairs: dict, kind: str) -> Column:
    """A constant map from text, which is quicker to build than one call for each entry."""
    return F.from_json(F.lit(json.dumps(pairs)), kind)


def decode_entities(text: Column) -> Column:
    """Decode character references: &eacute; &#8217; &#x2019; and old names without a semicolon."""
    parts = F.split(text, "&", -1)
    names, windows = _constant_map(NAMES, "map<string,string>"), _constant_map(WINDOWS, "map<string,int>")

    def one(part: Column, i: Column) -> Column:
        ref = F.regexp_extract(part, REFERENCE, 1)
        known = F.try_element_at(names, ref)
        old = F.regexp_extract(part, f"^({'|'.join(OPEN_NAMES)})", 1)  # '&notit;' is '&not' and 'it;'
        digits = F.rtrim(F.substring(ref, 2, 1 << 30), F.lit(";"))
        number = F.when(F.lower(digits).startswith("x"), F.conv(F.substring(digits, 2, 1 << 30), 16, 10)).otherwise(digits).try_cast("long")
        number = F.coalesce(F.try_element_at(windows, number.cast("string")).cast("long"), number, F.lit(0))
        rest = lambda r: F.substring(part, F.length(r) + 1, F.lit(1 << 30))
        return (F.when(i == 0, part)
                .when(ref.startswith("#"), F.concat(code_point_char(number), rest(ref)))
                .when((ref != "") & known.isNotNull(), F.concat(known, rest(ref)))
                .when(old != "", F.concat(F.try_element_at(names, old), rest(old)))
                .otherwise(F.concat(F.lit("&"), part)))

    # Most paragraphs hold no reference at all: they skip the decoding.
    return F.when(F.instr(text, "&") > 0, F.array_join(F.transform(parts, one), "")).otherwise(text)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _inside_parent(content: Column) -> Column:
    """`content` up to the end of an object or button that began before it."""
    parts = F.split(content, AROUND_TAG, -1)

    def follow(state: Column, part: Column) -> Column:
        step = F.when(part.rlike(f"^{AROUND_END}"), -1).when(part.rlike(f"^{AROUND_TAG}"), 1).otherwise(0)
        depth = F.when(state["depth"] < 0, state["depth"]).otherwise(state["depth"] + step)
        return F.struct(depth.alias("depth"), (state["kept"] + (depth >= 0).cast("int")).alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("kept"))
    kept = F.aggregate(parts, start, follow, lambda state: state["kept"])
    return F.when(content.contains("</") & content.rlike(AROUND_END), F.array_join(F.slice(parts, 1, kept), "")).otherwise(content)


def paragraphs(html: Column) -> Column:
    """array<struct<pos int, classes array<string>, text string>> of a page's `<p>` elements."""
    cleaned = F.regexp_replace(F.coalesce(html, F.lit("")), NON_CONTENT, "")
    pieces = F.split(cleaned, P_START, -1)
    body = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    body = F.when(F.size(pieces) > 1, body).otherwise(F.array().cast("array<string>"))

    def one(piece: Column, i: Column) -> Column:
        start_tag = F.regexp_extract(piece, START_TAG, 0)
        cls = F.regexp_replace(F.regexp_extract(start_tag, CLASS_ATTR, 1), "^[\"']|[\"']$", "")
        tokens = F.filter(F.split(cls, r"\s+"), lambda t: t != "")
        content = F.when(start_tag != "", F.substring(piece, F.length(start_tag) + 1, F.lit(1 << 30))).otherwise(F.lit(""))
        own = _once(F.regexp_replace(content, PARAGRAPH_END, ""), _inside_parent)
        plain = _once(own, lambda t: F.when(t.contains("<"), F.regexp_replace(t, TAG, "")).otherwise(t))
        text = _once(plain, decode_entities)
        return F.struct((i + 1).cast("int").alias("pos"), tokens.alias("classes"), text.alias("text"))

    return F.transform(body, one)
