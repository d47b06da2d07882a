"""Administration jobs: directories, pickers, lookups, searches and exports.

Export jobs write CSV text with a header line to a new run folder (under
``target`` or the session's shared folder) and return the rows read back
from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.operators import directories, search, sheets
from gradebook.plans import reports as report_jobs
from gradebook.sources import sinks
from gradebook.sources.tables import read_changes, read_tables


def teaching_load(spark: SparkSession, source: str, p_id: int | None = None) -> DataFrame:
    """Dashboard rows: assignments with professor and subject names."""
    return directories.teaching_load_rows(read_tables(spark, source), p_id)


def professor_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """One header per professor: display name, initial, classes and students."""
    return directories.professor_dashboard(read_tables(spark, source))


def student_directory(spark: SparkSession, source: str) -> DataFrame:
    """Every student with their placement."""
    return directories.student_directory(read_tables(spark, source))


def assignment_directory(spark: SparkSession, source: str) -> DataFrame:
    """Assignments with names, newest id first."""
    return directories.assignment_directory(read_tables(spark, source))


def professor_directory(spark: SparkSession, source: str) -> DataFrame:
    """All professors in name order, without password hashes."""
    return directories.professor_directory(read_tables(spark, source))


def entity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Students, professors, subjects and assignments, counted."""
    return directories.entity_counts(read_tables(spark, source))


def professor_options(spark: SparkSession, source: str) -> DataFrame:
    """Professor picker choices."""
    return directories.professor_options(read_tables(spark, source))


def subject_options(spark: SparkSession, source: str) -> DataFrame:
    """Subject picker choices with their labels."""
    return directories.subject_options(read_tables(spark, source))


def subject_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Subject names for the codes named in mark-entry posts."""
    codes = read_changes(spark, source, "mark_edits").select(F.col("sub_code").alias("code"))
    return directories.subject_lookup(read_tables(spark, source), codes)


def professor_by_email(spark: SparkSession, source: str) -> DataFrame:
    """Sign-in lookup for the emails named in professor posts."""
    emails = read_changes(spark, source, "staff_changes").select("email")
    return directories.professor_by_email(read_tables(spark, source), emails)


def student_search(
    spark: SparkSession, source: str, text: str | None = None, branch: str | None = None,
    sem: str | None = None,
) -> DataFrame:
    """Student directory filtered by text, branch and semester."""
    return search.search_students(student_directory(spark, source), text, branch, sem)


def professor_search(
    spark: SparkSession, source: str, text: str | None = None,
    designation: str | None = None, status: str | None = None,
) -> DataFrame:
    """Professor directory filtered by text, designation and status."""
    return search.search_professors(professor_directory(spark, source), text, designation, status)


def assignment_search(
    spark: SparkSession, source: str, text: str | None = None,
    branch: str | None = None, sem: str | None = None,
) -> DataFrame:
    """Assignment directory filtered by text, branch and semester."""
    return search.search_assignments(assignment_directory(spark, source), text, branch, sem)


def status_classes(spark: SparkSession, source: str) -> DataFrame:
    """Display group of every student's and professor's status."""
    return directories.status_classes(read_tables(spark, source))


def _read_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return sinks.read_text(spark, path, schema)


STUDENT_EXPORT_SCHEMA = "adm_no STRING, name STRING, branch_id STRING, sem_number STRING, status STRING"
PROFESSOR_EXPORT_SCHEMA = (
    "p_id STRING, name STRING, email STRING, designation STRING, phone STRING, status STRING"
)


def student_directory_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the student directory as display text; return the written rows."""
    rows = directories.student_directory_export(student_directory(spark, source))
    run = sinks.job_run(spark, "student_directory_export", target)
    sinks.write_text(rows, f"{run}/students")
    back = _read_text(spark, f"{run}/students", STUDENT_EXPORT_SCHEMA)
    sinks.write_manifest(spark, run, {"students": back.count()})
    return back


def professor_directory_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the professor directory as display text; return the written rows."""
    rows = directories.professor_directory_export(read_tables(spark, source))
    run = sinks.job_run(spark, "professor_directory_export", target)
    sinks.write_text(rows, f"{run}/professors")
    back = _read_text(spark, f"{run}/professors", PROFESSOR_EXPORT_SCHEMA)
    sinks.write_manifest(spark, run, {"professors": back.count()})
    return back


def mark_sheet_export(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write every class's sheet as display text, one file per class; return the rows.

    Each class is written by one task (one file needs one writer); rows are
    in sheet order inside each file. There may be very many small files, so
    tasks move their own into place, and the rows returned are those stored
    for writing instead of the files read back.
    """
    sheet = sinks.checkpointed(sheets.mark_sheet_display(report_jobs.mark_sheet(spark, source)))
    run = sinks.job_run(spark, "mark_sheet_export", target)
    path = f"{run}/sheets"
    ordered = sheet.repartition("t_id").sortWithinPartitions("t_id", "position")
    sinks.csv_writer(ordered).option("mapreduce.fileoutputcommitter.algorithm.version", 2).partitionBy("t_id").csv(path)
    sinks.write_manifest(spark, run, {"sheets": sheet.count()})
    return sheet.select("t_id", "position", "adm_no", "name", "total_display")
