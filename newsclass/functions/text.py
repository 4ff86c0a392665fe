"""Column expressions for tokenising and filtering text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters of any script, Unicode number characters
# or underscores. Apostrophes (straight or curly), hyphens and full stops split.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# A content term consists of letters only and is at least this long.
CONTENT_TERM_PATTERN = r"^\p{L}+$"
MIN_TERM_LENGTH = 3

# Line separators of article files: CR LF, a lone LF or a lone CR.
LINE_BREAK_PATTERN = r"\r\n|\n|\r"


def text_or_empty(text: Column) -> Column:
    """Null text reads as the empty string."""
    return F.coalesce(text, F.lit(""))


def tokenize(text: Column) -> Column:
    """Lower-case the text and cut it into word tokens, in text order."""
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TOKEN_PATTERN), 0)


def is_content_shape(term: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """True for terms of letters only with at least `min_length` characters."""
    return term.rlike(CONTENT_TERM_PATTERN) & (F.length(term) >= min_length)


def plain_text(text: Column) -> Column:
    """Small case, and one space for each run of white space but none at the ends: what copies of a text share."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\u001c-\u001f]+", " "))


def split_lines(text: Column) -> Column:
    """Lines of a text; a final separator does not start another line.

    Empty text has no line. Empty lines between two separators are kept.
    """
    body = F.regexp_replace(text_or_empty(text), r"(\r\n|\n|\r)\z", "")  # '$' would match before a last line break too
    return F.when(text_or_empty(text) == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK_PATTERN, -1)
    )
