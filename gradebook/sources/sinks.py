"""Writing snapshots, reports and exports.

Parquet files cannot be updated in place, so every job writes its result to a
new run folder and never over its own input. A run is complete only once its
``_manifest`` dataset exists; the manifest is written last, after every table
of the run. Readers pick the newest complete run, so a job stopped half way
leaves an incomplete folder that nobody reads, and a rerun simply writes a new
complete one. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.gradebook.outputDir"
# Tables of one run written at the same time.
WRITERS = 4
MANIFEST = "_manifest"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder jobs write to when no target is given.

    ``spark.gradebook.outputDir`` if set, else the session's checkpoint folder
    (``spark.checkpoint.dir``), which must name storage that every executor
    sees. A session on one machine may have neither and gets the SQL warehouse
    folder; on a cluster that is an error.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError(
                f"set spark.checkpoint.dir (or {OUTPUT_DIR_CONF}) to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def new_run(base: str) -> str:
    """A fresh, uniquely named run folder under ``base``; sortable by start time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def job_run(spark: SparkSession, job: str, target: str | None = None) -> str:
    """Run folder for ``job``: under ``target`` if given, else under the shared folder."""
    return new_run(target or f"{shared_dir(spark)}/gradebook/{job}")


def write_manifest(spark: SparkSession, run: str, counts: Mapping[str, int]) -> None:
    rows = [(name, None if n is None else int(n)) for name, n in counts.items()]
    (
        spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{run}/{MANIFEST}")
    )


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    run: str,
    partitions: Mapping[str, int] | None = None,
    count: bool = True,
    manifest: bool = True,
) -> dict[str, int | None]:
    """Write each table to ``<run>/<name>.parquet``, then the manifest.

    Returns rows written per table, counted from the written files (None
    when ``count`` is off). Tables listed in ``partitions`` are first
    coalesced to that many files. Without ``manifest``, each table's own
    ``_SUCCESS`` file is the only completion mark.
    """
    def write_one(name: str) -> int | None:
        path = f"{run}/{name}.parquet"
        n = (partitions or {}).get(name)
        df = tables[name]
        out = df.coalesce(n) if n else df
        out.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count() if count else None

    # The tables are independent, so their write jobs run side by side; the
    # manifest below is written only after every one of them has succeeded.
    with ThreadPoolExecutor(max_workers=min(WRITERS, max(1, len(tables)))) as pool:
        done = {name: pool.submit(write_one, name) for name in tables}
    counts: dict[str, int | None] = {name: f.result() for name, f in done.items()}
    if manifest:
        write_manifest(spark, run, counts)
    return counts


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written to its path yet.

    Every other error, such as storage that cannot be reached or files that
    cannot be read, is raised.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder under ``base``, or None."""
    manifests = if_written(
        lambda: spark.read.schema("table_name STRING, row_count BIGINT")
        .json(f"{base.rstrip('/')}/run-*/{MANIFEST}")
    )
    if manifests is None:
        return None
    found = (
        manifests.select(F.input_file_name().alias("f"))
        .select(F.regexp_extract("f", r"(run-[^/]+)/" + MANIFEST, 1).alias("run"))
        .agg(F.max("run").alias("run"))
        .first()
    )
    if found is None or found["run"] is None:
        return None
    return f"{base.rstrip('/')}/{found['run']}"


def csv_writer(df: DataFrame):
    """CSV with a header line that keeps every value exactly, white space included."""
    return (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


# Stands for "no value" while reading text back: an unquoted empty field is
# NULL, while a quoted empty field ("") stays an empty string.
_NO_VALUE = "\u0000"


def read_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_text` back with the same values."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NO_VALUE)
        .option("emptyValue", "")
        .csv(path)
    )


def write_text(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write display text as CSV with a header line; one folder per value of ``partition_by``."""
    writer = csv_writer(df)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored reliably, with its lineage cut.

    The rows are written as Parquet under the session's checkpoint folder
    (else the shared folder) and read back, so later reads see exactly the
    stored rows even where ``df`` itself is not deterministic. Unlike
    ``DataFrame.checkpoint``, which computes an uncached input twice (once to
    count it, once to save it), this computes it once.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or shared_dir(spark)
    path = new_run(f"{str(root).rstrip('/')}/gradebook-staged")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
