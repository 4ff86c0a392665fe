"""Stable hash buckets for train/test splits.

The bucket of a key is the first 8 hex digits of the MD5 digest of
'<seed>:<key>', read base 16, modulo 10000. It depends on the key and seed only,
so a split never changes with partitioning, file layout or a re-run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TRAIN_SHARE = 8000  # of 10000 buckets


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..9999 of a key column (rendered in decimal for numbers)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10000


def is_train(key: Column, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> Column:
    """True when the key falls on the training side."""
    return split_bucket(key, seed) < train_share


def split_name(key: Column, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> Column:
    """'train' or 'test' for a key column."""
    return F.when(is_train(key, seed, train_share), F.lit("train")).otherwise(F.lit("test"))


def text_fold(text: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a text by its MD5 digest; equal texts share a fold."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % folds).cast("int")
