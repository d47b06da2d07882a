"""The change history replayed: the database as it stood on any day, and in the end.

All jobs apply the posts of the five logs singly, in posting order; see
:mod:`gradebook.operators.history` for how that is done without a step per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.operators import history
from gradebook.sources import sinks
from gradebook.sources.tables import read_changes, read_tables


def _logs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {log: read_changes(spark, source, log) for log in schemas.CHANGE_LOGS}


def _versions(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return history.database_versions(read_tables(spark, source), _logs(spark, source))


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in schemas.DATABASE}


def database_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of every row of the seven tables, with the days it stood."""
    return history.in_one_table(_versions(spark, source), "version", "valid_from", "valid_to")


def final_database_state(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The seven tables after all posts, also written as one snapshot."""
    run = sinks.job_run(spark, "final_database_state", target)
    sinks.write_tables(spark, history.final_tables(read_tables(spark, source), _logs(spark, source)), run, count=False)
    tables = _stored(spark, run)
    keys = {"professor": "p_id", "subject": "subject_code", "t_assignment": "t_id"}
    for name, table in tables.items():
        key = ["adm_no", "subject_code"] if name in ("component_marks", "total_marks") else [keys.get(name, "adm_no")]
        tables[name] = table.withColumn("row_key", F.concat_ws("|", *(F.col(c).cast("string") for c in key)))
    return history.in_one_table(tables)


def replay_change_history(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the history of each table and the final snapshot; return each table's size day by day.

    ``<run>/history`` has the versions of each table, from which
    :func:`gradebook.operators.history.as_of` reads any day; ``<run>/final`` the
    tables after all posts. Returned are ``day`` (yyyy-mm-dd, or ``final``),
    ``table_name`` and ``row_count`` at the end of each day on which rows came or went.
    """
    run = sinks.job_run(spark, "replay_change_history", target)
    sinks.write_tables(spark, _versions(spark, source), f"{run}/history", count=False)
    versions = _stored(spark, f"{run}/history")
    final = {name: history.as_of(table).select(*schemas.DATABASE[name].names) for name, table in versions.items()}
    counts = sinks.write_tables(spark, final, f"{run}/final")
    # The run as a whole is complete once the final state is written.
    sinks.write_manifest(spark, run, counts)
    at_end = spark.createDataFrame([("final", *row) for row in counts.items()], "day STRING, table_name STRING, row_count BIGINT")
    return daily_row_counts(versions).unionByName(at_end)


def daily_row_counts(versions: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table at the end of each day on which its number of rows changed."""
    changes = None
    for name, table in versions.items():
        came = table.select(F.col("valid_from").alias("day"), F.lit(1).alias("more"))
        went = table.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("day"), F.lit(-1).alias("more"))
        part = came.unionByName(went).groupBy("day").agg(F.sum("more").alias("more")).withColumn("table_name", F.lit(name))
        changes = part if changes is None else changes.unionByName(part)
    # One row per table and day: bounded by the calendar.
    so_far = Window.partitionBy("table_name").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    sizes = changes.withColumn("row_count", F.sum("more").over(so_far)).where("day IS NOT NULL AND more <> 0")
    return sizes.select(F.col("day").cast("string").alias("day"), "table_name", "row_count")
