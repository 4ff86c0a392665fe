"""Canonical row comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ("topics", "stop_words", "noun_lexicon", "noun_exceptions", "feature_terms", "search_responses",
          "fetched_pages", "articles", "recrawled_articles", "incoming_documents", "libsvm_lines", "document_reviews")


def canon(v, digits: int = 6):
    """A hashable, engine-independent form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return canon(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(tuple(v), digits)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duckdb(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canon(r[i]) for i in idx) for r in res.fetchall())


def duckdb_views(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark only: {only_a}\nsql only: {only_b}"
