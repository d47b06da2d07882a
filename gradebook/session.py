"""Session settings the jobs are planned for.

Adaptive execution re-plans joins from measured sizes: a side that turns out
small is broadcast, skewed partitions of a sort-merge join are split, and
small shuffle partitions are merged. Sessions created elsewhere keep their
own settings; these are the ones this library is tuned and tested with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def build_session(master: str, app: str, shuffle_partitions: int, **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
