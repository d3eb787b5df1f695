"""Repeatable train/test assignment from a hash of a key column.

``randomSplit`` draws per partition, so the same seed selects different rows
when the input's partitioning changes. Hashing a stable key instead makes the
assignment a pure function of the row: a row trains when the first four hex
digits of ``md5('<seed>:' || key)`` sort below a threshold derived from the
training fraction (``'cccd'`` for 0.8).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_threshold(train_fraction: float) -> str:
    """Four lower-case hex digits ``t`` such that a uniform hash sorts below ``t``
    with probability ``train_fraction`` (rounded up to the next 1/65536)."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    n = math.ceil(train_fraction * 65536)
    return "g" if n >= 65536 else format(n, "04x")


def keyed_split_expr(key: str | Column, seed: int = 42, train_fraction: float = 0.8) -> Column:
    """Boolean column: true when the row belongs to the training split."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.substring(digest, 1, 4) < F.lit(split_threshold(train_fraction))
