"""Keyed hashes that make splits and folds independent of partitioning.

``h(t)`` is the first 8 hex digits of the MD5 of the text ``t`` read as an
unsigned integer. A row's split or fold depends only on its own key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as a non-negative BIGINT."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_hash(prefix: str, *keys: Column | str) -> Column:
    """``h(prefix + key1 + ':' + key2 ...)`` with ids written in decimal."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    return md5_prefix_hash(F.concat(F.lit(prefix), F.concat_ws(":", *[p.cast("string") for p in parts])))


def in_training(prefix: str, percent: int, *keys: Column | str) -> Column:
    """True when the keyed hash falls in the first ``percent`` of 100 buckets."""
    return F.pmod(keyed_hash(prefix, *keys), F.lit(100)) < percent


def fold_of(num_folds: int, *keys: Column | str) -> Column:
    """Cross-validation fold ``h('fold:' + keys) mod num_folds`` as INT."""
    return F.pmod(keyed_hash("fold:", *keys), F.lit(num_folds)).cast("int")
