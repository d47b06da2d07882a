"""Keeping temporary files few during jobs of several steps."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that are no longer used.

    Spark does so when its driver collects garbage, which may be half an hour later;
    by then each step's files would have added up. Called between steps, after the
    result of one was stored.
    """
    gc.collect()
    spark._jvm.System.gc()
