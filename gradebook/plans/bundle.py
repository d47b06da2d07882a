"""The class report bundle: all six class reports from one pass over the class join.

The class join is computed once and written to the run folder; the six
reports and the summary are then read from that staged table, so the joins
run once however many reports are produced, and a lost executor only
recomputes from the staged files. Each report lands in its own folder of
the run; the manifest is written last. A rerun writes a new run, and
:func:`latest_bundle` always reads the newest complete one, so a rerun
replaces the previous output as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradebook.operators import membership, reports
from gradebook.sources import sinks
from gradebook.sources.tables import read_tables


def class_report_bundle(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the six class reports and the per-class summary; return the summary."""
    run = sinks.job_run(spark, "class_report_bundle", target)
    staged = f"{run}/_class_scores.parquet"
    membership.class_scores(read_tables(spark, source)).write.mode("errorifexists").parquet(staged)
    scores = spark.read.parquet(staged)
    sinks.write_tables(
        spark,
        {
            "grade_bands": reports.grade_bands(scores),
            "mark_distribution": reports.mark_distribution(scores),
            "top_performers": reports.top_performers(scores),
            "weak_students": reports.weak_students(scores),
            "series_averages": reports.series_averages(scores),
            "pass_fail": reports.pass_fail(scores),
            "class_summary": reports.class_summary(scores),
        },
        run,
    )
    return spark.read.parquet(f"{run}/class_summary.parquet")


def latest_bundle(spark: SparkSession, base: str, report: str) -> DataFrame | None:
    """One report of the newest complete bundle under ``base``."""
    run = sinks.latest_run(spark, base)
    return None if run is None else spark.read.parquet(f"{run}/{report}.parquet")
