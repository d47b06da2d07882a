"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, keys: DataFrame, key: str, size: int) -> DataFrame:
    """The rows of at most ``size`` of ``keys``, the same ones each time.

    ``keys`` has the column ``key`` and any others to add. They are chosen by hash
    before the rows' wide columns are read; at most ``size`` keys are broadcast.
    """
    chosen = keys.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size)
    return rows.join(F.broadcast(chosen), key)
