"""Reading the marks database and its change logs from Parquet snapshots.

A snapshot is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Every read uses the declared schema from
:mod:`gradebook.schemas`; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from gradebook import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of a snapshot, read with its declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(source, name))


@dataclass(frozen=True)
class Database:
    """The seven tables of the marks database as lazy DataFrames."""

    student_details: DataFrame
    student_class: DataFrame
    professor: DataFrame
    subject: DataFrame
    t_assignment: DataFrame
    component_marks: DataFrame
    total_marks: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "Database":
        return replace(self, **changed)


def read_tables(spark: SparkSession, source: str) -> Database:
    """Scan the seven database tables of the snapshot at ``source``."""
    return Database(**{name: read_table(spark, source, name) for name in schemas.DATABASE})


def read_changes(spark: SparkSession, source: str, log: str) -> DataFrame:
    """One change log (``mark_edits``, ``roster_changes``, ...) with its all-text schema."""
    if log not in schemas.CHANGE_LOGS:
        raise ValueError(f"unknown change log {log!r}")
    return read_table(spark, source, log)


def read_change_files(spark: SparkSession, path: str, log: str, fmt: str = "parquet") -> DataFrame:
    """Form posts delivered as CSV, JSON or Parquet files, read with the log's text schema.

    A missing field is NULL. CSV files are expected to carry a header line.
    """
    reader = spark.read.schema(schemas.CHANGE_LOGS[log])
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def stream_changes(
    spark: SparkSession, source: str, log: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A change log as a stream of new files, with its all-text schema.

    A log stored as a folder of files is streamed file by file as files
    arrive. A log stored as one file is streamed from its parent folder
    through a file-name filter, since a stream source must be a folder.
    """
    path = table_path(source, log)
    reader = spark.readStream.schema(schemas.CHANGE_LOGS[log])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schemas.CHANGE_LOGS[log]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single_file:
        return reader.option("pathGlobFilter", f"{log}.parquet").parquet(source.rstrip("/"))
    return reader.parquet(path)
