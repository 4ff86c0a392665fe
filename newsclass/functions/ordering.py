"""Order keys that let "latest row per group" run as a hash aggregation.

`max(struct(ts, id))` orders lexicographically but its struct buffer forces a
sort-based aggregation. Packing (ts, id) into one DECIMAL(38,0),

    key = micros(ts) * 2^64 + (id + 2^63)

keeps the same order (ids are 64-bit, so the low part never carries into the
high part) and fits easily (present-day timestamps give about 3e34 < 1e38).
`max(key)` and `max_by(x, key)` then use hash aggregation with partial
aggregation before the shuffle, so even a group holding a large share of the
rows is reduced to one buffer per task without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_64 = "CAST(18446744073709551616 AS DECIMAL(38,0))"
_TWO_63 = "CAST(9223372036854775808 AS DECIMAL(38,0))"


def time_id_key(ts: Column, row_id: Column) -> Column:
    """DECIMAL(38,0) ordering like (ts, row_id); null when either part is null."""
    return (F.unix_micros(ts).cast("decimal(38,0)") * F.expr(_TWO_64)
            + (row_id.cast("decimal(38,0)") + F.expr(_TWO_63)))


def key_id(key: Column) -> Column:
    """The row id packed in a key."""
    return (F.pmod(key, F.expr(_TWO_64)) - F.expr(_TWO_63)).cast("bigint")


def key_time(key: Column) -> Column:
    """The timestamp packed in a key."""
    low = F.pmod(key, F.expr(_TWO_64))
    return F.timestamp_micros(((key - low) / F.expr(_TWO_64)).cast("bigint"))


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
