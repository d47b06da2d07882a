"""Snapshot ingest: the normalised copy of the database every later job reads.

Reads the seven tables with their declared schemas, trims and upper-cases
every adm_no, subject_code and branch_id value, and writes all seven to a
new snapshot folder. No row is dropped, merged or added. The manifest, with
the row count of each written table, is written only after all seven tables,
so a snapshot without it is incomplete and a rerun writes a fresh one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.codes import code
from gradebook.operators import masking
from gradebook.sources import sinks
from gradebook.sources.tables import read_tables


def normalise_codes(df: DataFrame) -> DataFrame:
    """The table with its code columns trimmed and upper-cased; other values untouched."""
    return df.select(
        *[code(c).alias(c) if c in schemas.CODE_COLUMNS else F.col(c) for c in df.columns]
    )


def snapshot_ingest(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write a normalised snapshot of the seven tables; return rows written per table."""
    db = read_tables(spark, source)
    run = sinks.job_run(spark, "snapshot_ingest", target)
    tables = {name: normalise_codes(df) for name, df in db.tables().items()}
    sinks.write_tables(spark, tables, run)
    return spark.read.schema("table_name STRING, row_count BIGINT").json(f"{run}/{sinks.MANIFEST}")


def masked_copy(spark: SparkSession, source: str, secret: str, target: str | None = None) -> DataFrame:
    """Write a snapshot without personal data for developers and researchers; return all its rows."""
    run = sinks.job_run(spark, "masked_copy", target)
    sinks.write_tables(spark, masking.masked(read_tables(spark, source), secret).tables(), run)
    return masking.all_rows(read_tables(spark, run))
