"""Loading the seven tables from the relational database and writing them back.

Each table is read by many tasks at once, each task fetching one key range:
tables with a numeric key (``p_id``, ``t_id``) are split into equal ranges
between the key's minimum and maximum; tables keyed by text codes are split by
a hash of the key, written as one WHERE predicate per task. The hash
expression is database-specific and can be passed in; the default suits
MySQL. Column types are then cast to the declared schemas, so later jobs see
the same types as from Parquet snapshots, and codes are normalised as in
snapshot ingest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.codes import code
from gradebook.sources.tables import Database

NUMERIC_KEYS = {"professor": "p_id", "t_assignment": "t_id"}
TEXT_KEYS = {
    "student_details": "adm_no",
    "student_class": "adm_no",
    "subject": "subject_code",
    "component_marks": "adm_no",
    "total_marks": "adm_no",
}
# Hash bucket of a text key in MySQL; {column}, {n} and {i} are filled in.
MYSQL_BUCKET = "MOD(CRC32({column}), {n}) = {i}"


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.DATABASE[name]
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in schemas.CODE_COLUMNS:
            c = code(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def key_bounds(spark: SparkSession, url: str, props: Mapping[str, str], table: str,
               column: str) -> tuple[int, int]:
    """Smallest and largest key, read with one small query pushed to the database."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                        properties=dict(props))
        .first()
    )
    lo, hi = bounds["lo"], bounds["hi"]
    return (int(lo or 0), int(hi or 0))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    props: Mapping[str, str],
    name: str,
    partitions: int,
    bucket_predicate: str = MYSQL_BUCKET,
) -> DataFrame:
    """One table read in ``partitions`` parallel key ranges."""
    if name in NUMERIC_KEYS:
        column = NUMERIC_KEYS[name]
        lo, hi = key_bounds(spark, url, props, name, column)
        df = spark.read.jdbc(
            url, name, column=column, lowerBound=lo, upperBound=hi + 1,
            numPartitions=partitions, properties=dict(props),
        )
    else:
        column = TEXT_KEYS[name]
        predicates = [
            bucket_predicate.format(column=column, n=partitions, i=i) for i in range(partitions)
        ]
        df = spark.read.jdbc(url, name, predicates=predicates, properties=dict(props))
    return _typed(df, name)


def read_tables_jdbc(
    spark: SparkSession,
    url: str,
    props: Mapping[str, str],
    partitions: int = 32,
    bucket_predicate: str = MYSQL_BUCKET,
) -> Database:
    """All seven tables from the database, each read in parallel key ranges."""
    return Database(**{
        name: read_table_jdbc(spark, url, props, name, partitions, bucket_predicate)
        for name in schemas.DATABASE
    })


def write_tables_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    props: Mapping[str, str],
    suffix: str = "_snapshot",
    writers: int = 16,
) -> None:
    """Write changed tables to ``<table><suffix>`` tables of the database.

    Each table is written by ``writers`` tasks in batches. Writing to separate
    tables leaves the live ones untouched; swapping them in is one statement
    on the database side, which keeps readers from seeing a half-written table.
    """
    for name, df in tables.items():
        (
            df.repartition(writers)
            .write.mode("overwrite")
            .option("batchsize", 10_000)
            .option("truncate", True)
            .jdbc(url, f"{name}{suffix}", properties=dict(props))
        )
