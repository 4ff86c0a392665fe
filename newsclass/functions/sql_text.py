"""SQL text for expressions with many constants.

Large constant sets and maps (lexicon, vocabulary, model parameters) are written
as SQL text and turned into one Column with `F.expr`, instead of one `F.lit` per
value; the resulting plan is the same, but building it takes one call instead
of thousands.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_str(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_in(expr: str, values: Iterable[str]) -> str:
    """`expr IN (...)` over string constants; false for no constants."""
    vals = list(values)
    if not vals:
        return "false"
    return f"({expr} IN ({', '.join(sql_str(v) for v in vals)}))"


def sql_double(x: float) -> str:
    """A double literal (NaN and infinities included)."""
    if x != x:
        return "double('NaN')"
    if x in (float("inf"), float("-inf")):
        return f"double('{'-' if x < 0 else ''}Infinity')"
    return f"{x!r}D"


def sql_string_map(pairs: Iterable[tuple[str, int]]) -> str:
    """map('k', v, ...) of strings to integers; null for no pairs."""
    items = [f"{sql_str(k)}, {int(v)}" for k, v in pairs]
    return f"map({', '.join(items)})" if items else "CAST(NULL AS MAP<STRING, INT>)"
