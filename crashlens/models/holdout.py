"""Deterministic split into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(key: str) -> Column:
    """Flag one in five keys as held out. Only the key is hashed, so new data never reassigns one."""
    return F.pmod(F.xxhash64(F.lit("held out"), key), F.lit(NUM_FOLDS)) == 0
