"""The class legend (topics) and stop-word lists.

The legend has a row for each class; it is collected once and inlined into plans as
constant maps. Stop words are a table, which Spark broadcasts when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed around folder names: ASCII white space and Unicode separators.
_SURROUNDING_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _map(pairs: list[tuple]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


@dataclass(frozen=True)
class Classes:
    """Topics: label, display name, folder name and search term of each class."""

    labels: tuple[int, ...]
    names: tuple[str, ...]
    dirs: tuple[str, ...]
    search_terms: tuple[str, ...]

    @classmethod
    def from_table(cls, topics: DataFrame) -> "Classes":
        rows = topics.select("label", "class_name", "class_dir", "search_term").collect()
        rows = sorted(rows, key=lambda r: r["label"])
        return cls(tuple(r["label"] for r in rows), tuple(r["class_name"] for r in rows),
                   tuple(r["class_dir"] for r in rows), tuple(r["search_term"] for r in rows))

    def label_of_folder(self, class_dir: Column) -> Column:
        """Label of a folder name: trimmed, case ignored, matching exactly one topic's
        folder or display name; null when it matches none or several."""
        keys: dict[str, set[int]] = {}
        for label, name, folder in zip(self.labels, self.names, self.dirs):
            for k in (name, folder):
                if k is not None:
                    keys.setdefault(k.lower(), set()).add(label)
        unique = [(k, next(iter(v))) for k, v in sorted(keys.items()) if len(v) == 1]
        key = F.lower(F.regexp_replace(class_dir, _SURROUNDING_SPACE, ""))
        if not unique:
            return F.lit(None).cast("int")
        return F.try_element_at(_map(unique), key).cast("int")

    def name_of(self, label: Column) -> Column:
        """Display name of a label column; null for unknown labels."""
        return F.try_element_at(_map(list(zip(self.labels, self.names))), label)

    def name_of_search_term(self, term: Column) -> Column:
        return F.try_element_at(_map(list(zip(self.search_terms, self.names))), term)

    def label_of_name(self, name: Column) -> Column:
        return F.try_element_at(_map(list(zip(self.names, self.labels))), name).cast("int")


class StopWords:
    """The union of all stop-word lists."""

    def __init__(self, stop_words: DataFrame):
        self.table = stop_words.select("word").where(F.col("word").isNotNull()).distinct()

    def drop_stop_words(self, df: DataFrame, term_col: str) -> DataFrame:
        """Rows of `df` whose `term_col` is on no stop list."""
        return df.join(self.table.withColumnRenamed("word", term_col), term_col, "left_anti").select(df.columns)
