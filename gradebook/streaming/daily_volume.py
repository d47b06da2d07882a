"""Mark-entry volume per subject and UTC day, counted as posts stream in.

Posts are counted in the day of their ``submitted_at``, however late or out of
order they arrive; none is dropped. What the stream remembers of a post (its
seq, subject, day and whether it is valid) is appended to a log in one folder
per day, so a backlog of any length waits on shared storage and not in memory.
The current counts are read from that log, each seq once.

A day closes once posts from four days after its end have been seen. Its counts
are then published, once. Posts for a closed day still enter the current counts.

A stopped stream resumes from its checkpoint. A micro-batch that runs again
changes nothing: its posts have the same seqs, and closed days stay closed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.operators import validation
from gradebook.sources import sinks
from gradebook.sources.tables import stream_changes

# Days of event time after which a day's counts are taken for complete.
LATENESS_DAYS = 4
POST_SCHEMA = "seq BIGINT, subject_code STRING, accepted BOOLEAN, day DATE"
COUNT_SCHEMA = "subject_code STRING, day DATE, n_posts BIGINT, n_valid BIGINT"
_DAY_MICROS = 86_400_000_000


def counted_posts(posts: DataFrame) -> DataFrame:
    """What is kept of each mark-entry post; a post without a time has no day."""
    day = F.floor(F.unix_micros("submitted_at") / F.lit(_DAY_MICROS)).cast("int")
    return validation.mark_posts(posts, dedupe=False).select(
        "seq", F.nullif(code("sub_code"), F.lit("")).alias("subject_code"), "accepted",
        F.date_from_unix_date(day).alias("day"),
    )


def daily_counts(counted: DataFrame) -> DataFrame:
    """Posts and valid posts per subject and day; copies of one seq count once."""
    return counted.dropDuplicates(["seq"]).groupBy("subject_code", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("accepted").alias("n_valid")
    )


def _log(spark: SparkSession, home: str) -> DataFrame:
    """Every post counted so far; filters on ``day`` read only those days' folders."""
    log = sinks.if_written(
        lambda: spark.read.schema(POST_SCHEMA).parquet(f"{home}/posts")
    )
    return spark.createDataFrame([], POST_SCHEMA) if log is None else log


def closed_counts(spark: SparkSession, home: str) -> DataFrame:
    """The counts published when each day closed."""
    closed = sinks.if_written(
        lambda: spark.read.schema(COUNT_SCHEMA).parquet(f"{home}/closed/attempt-*")
    )
    return spark.createDataFrame([], COUNT_SCHEMA) if closed is None else closed


def current_counts(spark: SparkSession, home: str) -> DataFrame:
    """Counts per subject and day of every post seen so far."""
    return daily_counts(_log(spark, home)).select("subject_code", "day", "n_posts", "n_valid")


def _close_days(spark: SparkSession, home: str) -> None:
    """Publish the counts of days that have closed since the last time."""
    log = _log(spark, home)
    # One row per day at most: the folders' names, not the posts.
    days = {row["day"] for row in log.select("day").distinct().collect() if row["day"]}
    if not days:
        return
    done = {row["day"] for row in closed_counts(spark, home).select("day").distinct().collect()}
    newest = max(days)
    due = sorted(d for d in days - done if (newest - d).days > LATENESS_DAYS)
    if due:
        counts = daily_counts(log.where(F.col("day").isin(due)))
        counts.select("subject_code", "day", "n_posts", "n_valid").coalesce(1).write.parquet(
            f"{home}/closed/attempt-{uuid.uuid4().hex[:12]}"
        )


def run_daily_volume(spark: SparkSession, source: str, home: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Count every post not yet counted, then stop; resumable from ``home``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counted_posts(batch).write.mode("append").partitionBy("day").parquet(f"{home}/posts")
        _close_days(session, home)

    query = (
        stream_changes(spark, source, "mark_edits", max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{home}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_entry_volume(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream all mark-entry posts; return the posts and valid posts per subject and day."""
    home = target or sinks.job_run(spark, "daily_entry_volume")
    run_daily_volume(spark, source, home)
    return current_counts(spark, home)
