"""Mark-entry posts applied continuously with Structured Streaming.

Each micro-batch of posts is validated; invalid posts go to a quarantine
folder, and the batch's winning valid post per mark row (highest seq) is
appended to a log of winners. The current marks are a stored copy of all mark
rows with the winners of later batches applied, and can be read after every
micro-batch. Once these winners have grown to a share of the copy, a new copy
with them merged in is written and readers switch to it, so neither reading
nor writing ever goes through the whole history.

A mark row remembers the seq of the post it was last changed by, and only a
higher one changes it. So posts may come in any order, and a micro-batch that is
replayed after a restart, or a post delivered twice, changes nothing. Progress
is kept in the stream's checkpoint folder, so a restarted stream resumes after
the last committed batch.

Every write of a batch goes to its own attempt folder, where its files appear
only once the write is committed. Older copies and the winners merged into the
newest one are no longer read; they can be removed while no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.functions.marks import total_of
from gradebook.operators import membership, mutations, reports, validation
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources import sinks
from gradebook.sources.tables import Database, read_tables, stream_changes

WINNER_SCHEMA = (
    "adm STRING, subject STRING, seq BIGINT, new_assignment_marks DOUBLE, "
    "new_attendance_marks DOUBLE, new_series_one DOUBLE, new_series_two DOUBLE"
)
ROW_SCHEMA = (
    "adm STRING, subject STRING, adm_no STRING, subject_code STRING, assignment_marks DOUBLE, "
    "attendance_marks DOUBLE, series_one DOUBLE, series_two DOUBLE, total_mark DOUBLE, "
    "has_total BOOLEAN, last_seq BIGINT, part INT"
)
SUMMARY_SCHEMA = (
    "t_id BIGINT, n_students BIGINT, weak BIGINT, average BIGINT, good BIGINT, "
    "excellent BIGINT, pass_count BIGINT, fail_count BIGINT, series_one_avg DOUBLE, "
    "series_two_avg DOUBLE, top_mark DOUBLE"
)


# Mark rows are stored in so many parts by subject; a reader of few subjects reads few of them.
SUBJECT_PARTS = 64
# A part is written by so many tasks at most.
STUDENT_SLICES = 16
# Winners are merged into a new copy once they are this share of its rows, or from so many batches.
MERGE_SHARE, MERGE_BATCHES = 0.1, 50


def _attempt(home: str, part: str, batch_id: int) -> str:
    return f"{home}/{part}/batch={batch_id}/attempt-{uuid.uuid4().hex[:12]}"


def _subject_part(subject: str) -> Column:
    return F.pmod(F.xxhash64(subject), F.lit(SUBJECT_PARTS)).cast("int")


def _winner_log(spark: SparkSession, home: str) -> DataFrame:
    """The winners of every batch so far, with the batch."""
    log = sinks.if_written(
        lambda: spark.read.schema(f"{WINNER_SCHEMA}, batch INT").option("basePath", f"{home}/winners")
        .parquet(f"{home}/winners/batch=*/attempt-*")
    )
    return spark.createDataFrame([], f"{WINNER_SCHEMA}, batch INT") if log is None else log


def winners(spark: SparkSession, home: str, after: int = -1) -> DataFrame:
    """Per mark row, the winner with the highest seq logged by batches later than ``after``."""
    best = _winner_log(spark, home).where(F.col("batch") > after).groupBy("adm", "subject").agg(F.max(F.struct(
        "seq", "new_assignment_marks", "new_attendance_marks", "new_series_one",
        "new_series_two")).alias("_w"))
    return best.select("adm", "subject", "_w.*")


def _initial_rows(base: Database, scheme: Scheme) -> DataFrame:
    """The snapshot's mark rows with their totals, none of them changed by a post yet."""
    totals = base.total_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("subject"), "total_mark", F.lit(True).alias("has_total")
    )
    rows = base.component_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("subject"), "adm_no", "subject_code", *scheme.mark_columns
    )
    return rows.join(totals, ["adm", "subject"], "left").select(
        *rows.columns, "total_mark", F.coalesce("has_total", F.lit(False)).alias("has_total"),
        F.lit(None).cast("long").alias("last_seq"), _subject_part("subject").alias("part"),
    )


def _applied(rows: DataFrame, wins: DataFrame, scheme: Scheme) -> DataFrame:
    """Stored mark rows with the winners that are newer than each row's last change."""
    new = [f"new_{c}" for c in scheme.mark_columns]
    joined = rows.join(wins.select("adm", "subject", "seq", *new), ["adm", "subject"], "left")
    newer = F.coalesce(F.col("seq") > F.coalesce("last_seq", F.lit(-(2**63))), F.lit(False))
    changed = joined.withColumn("newer", newer).withColumns(
        {c: F.when(F.col("newer"), F.col(f"new_{c}")).otherwise(F.col(c)) for c in scheme.mark_columns}
    )
    return changed.withColumns({
        "total_mark": F.when(F.col("newer"), total_of(*scheme.mark_columns)).otherwise(F.col("total_mark")),
        "has_total": F.col("has_total") | F.col("newer"),
        "last_seq": F.when(F.col("newer"), F.col("seq")).otherwise(F.col("last_seq")),
    }).select(*rows.columns)


def _write_copy(spark: SparkSession, rows: DataFrame, home: str, last_batch: int) -> None:
    """Write a complete copy of the mark rows; readers use it once its manifest is there."""
    run = sinks.new_run(f"{home}/marks")
    # Slices by student spread a subject that everyone takes over several tasks. Unlike ranges,
    # they need no sample, for which all rows would be computed twice.
    spread = rows.repartition("part", F.pmod(F.xxhash64("adm"), F.lit(STUDENT_SLICES)))
    spread.write.partitionBy("part").parquet(f"{run}/marks.parquet")
    n_rows = spark.read.schema(ROW_SCHEMA).parquet(f"{run}/marks.parquet").count()
    progress = spark.createDataFrame([(last_batch, n_rows)], "last_batch INT, n_rows BIGINT")
    sinks.write_tables(spark, {"progress": progress}, run)


def _latest_copy(spark: SparkSession, home: str) -> tuple[DataFrame, int, int]:
    """The newest complete copy, the last batch merged into it, and its number of rows."""
    run = sinks.latest_run(spark, f"{home}/marks")
    if run is None:
        raise FileNotFoundError(f"no mark stream has started in {home}")
    progress = spark.read.parquet(f"{run}/progress.parquet").first()
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{run}/marks.parquet")
    return rows, progress["last_batch"], progress["n_rows"]


def current_rows(
    spark: SparkSession, home: str, parts: list[int] | None = None, scheme: Scheme = DEFAULT
) -> DataFrame:
    """Every mark row as it stands after the last micro-batch, or those of some subject parts.

    ``last_seq`` is the post that changed a row last, NULL if none did; ``has_total``
    tells whether the row has a stored total.
    """
    rows, last_batch, _ = _latest_copy(spark, home)
    wins = winners(spark, home, last_batch)
    if parts is not None:
        rows, wins = rows.where(F.col("part").isin(parts)), wins.where(_subject_part("subject").isin(parts))
    return _applied(rows, wins, scheme)


def current_database(spark: SparkSession, base: Database, home: str, scheme: Scheme = DEFAULT) -> Database:
    """The tables with the marks and totals as they stand after the last micro-batch."""
    rows = current_rows(spark, home, scheme=scheme).withColumn("touched", F.col("last_seq").isNotNull())
    return base.with_tables(
        component_marks=rows.select("adm_no", "subject_code", *scheme.mark_columns),
        total_marks=mutations.totals_after(base, rows),
    )


class MarkEditSink:
    """foreachBatch handler: quarantine, log winners, keep the marks current, publish summaries."""

    def __init__(self, base: Database, home: str, summaries: bool, scheme: Scheme = DEFAULT):
        self.base, self.home, self.summaries, self.scheme = base, home, summaries, scheme

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        wins_path = _attempt(self.home, "winners", batch_id)
        # Copies of a post cannot change which one is last, so only the few rejected ones are compared.
        posts = validation.mark_posts(batch, self.scheme, dedupe=False)
        rejected = posts.where(~F.col("accepted")).select("seq", "adm_no", "sub_code", "bad_fields").distinct()
        rejected.write.parquet(_attempt(self.home, "rejected", batch_id))
        new = [f"new_{c}" for c in self.scheme.mark_columns]
        posts.where(F.col("accepted")).groupBy("adm", "subject").agg(
            F.max(F.struct("seq", *new)).alias("_w")
        ).select("adm", "subject", "_w.*").write.parquet(wins_path)
        self._merge_if_due(spark, batch_id)
        if self.summaries:
            self._publish(spark, spark.read.schema(WINNER_SCHEMA).parquet(wins_path), batch_id)

    def _merge_if_due(self, spark: SparkSession, batch_id: int) -> None:
        _, last_batch, n_rows = _latest_copy(spark, self.home)
        if batch_id <= last_batch:
            return  # replayed after its winners were merged
        pending = _winner_log(spark, self.home).where(F.col("batch") > last_batch).count()
        if pending >= MERGE_SHARE * n_rows or batch_id - last_batch >= MERGE_BATCHES:
            _write_copy(spark, current_rows(spark, self.home, scheme=self.scheme), self.home, batch_id)

    def _publish(self, spark: SparkSession, wins: DataFrame, batch_id: int) -> None:
        """Recompute the summaries of the classes this batch touched and append them.

        Only the stored parts that hold the touched subjects are read, and
        placements are narrowed to the touched cohorts, so a micro-batch's work
        follows what it touched rather than the size of the whole marks table.
        """
        placed = membership.placements(self.base).select("adm", "class_branch", "sem_number")
        touched = sinks.checkpointed(
            wins.select(F.col("adm"), F.col("subject").alias("class_subject"))
            .join(placed, "adm")
            .select(*membership.CLASS_KEY)
            .distinct()
        )
        # At most SUBJECT_PARTS numbers.
        parts = [r[0] for r in touched.select(_subject_part("class_subject")).distinct().collect()]
        subjects = touched.select(F.col("class_subject").alias("subject")).distinct()
        cohorts = touched.select(F.col("class_branch").alias("_branch"), "sem_number").distinct()
        rows = current_rows(spark, self.home, parts, self.scheme).join(subjects, "subject", "left_semi")
        db = self.base.with_tables(
            component_marks=rows.select("adm_no", "subject_code", *self.scheme.mark_columns),
            total_marks=rows.where("has_total").select("adm_no", "subject_code", "total_mark"),
            student_class=self.base.student_class.withColumn("_branch", code("branch_id"))
            .join(cohorts, ["_branch", "sem_number"], "left_semi").drop("_branch"),
        )
        classes = membership.classes(db).join(touched, list(membership.CLASS_KEY), "left_semi")
        scores = membership.class_scores(db.with_tables(t_assignment=classes.select(
            "t_id", "p_id", "subject_code", "academic_year", "branch_id", "sem_number")))
        out = reports.class_summary(scores, self.scheme).withColumn("batch_id", F.lit(batch_id))
        out.write.parquet(_attempt(self.home, "summaries", batch_id))


def run_mark_stream(
    spark: SparkSession,
    source: str,
    home: str,
    summaries: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every mark-entry post not yet processed, then stop.

    ``home`` holds the checkpoint, the current marks, the winners log, the quarantine
    and the published summaries; running again with the same ``home`` resumes.
    """
    base = read_tables(spark, source)
    if sinks.latest_run(spark, f"{home}/marks") is None:
        _write_copy(spark, _initial_rows(base, DEFAULT), home, last_batch=-1)
    if summaries:
        initial = f"{home}/summaries/batch=-1"
        if sinks.latest_run(spark, initial) is None:
            run = sinks.new_run(initial)
            scores = membership.class_scores(base)
            sinks.write_tables(spark, {"summary": reports.class_summary(scores).withColumn(
                "batch_id", F.lit(-1))}, run)
    posts = stream_changes(spark, source, "mark_edits", max_files_per_trigger)
    query = (
        posts.writeStream.foreachBatch(MarkEditSink(base, home, summaries))
        .option("checkpointLocation", f"{home}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_marks(spark: SparkSession, home: str) -> DataFrame:
    """Marks and total of every mark row as they stand after the last micro-batch."""
    return current_rows(spark, home).select("adm_no", "subject_code", *DEFAULT.mark_columns, "total_mark")


def published_summaries(spark: SparkSession, home: str) -> DataFrame:
    """Per class, the summary of the latest batch that published it."""
    initial = sinks.latest_run(spark, f"{home}/summaries/batch=-1")
    parts = spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id INT").parquet(
        f"{initial}/summary.parquet"
    )
    later = sinks.if_written(
        lambda: spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id INT").parquet(
            f"{home}/summaries/batch=[0-9]*/attempt-*"
        )
    )
    if later is not None:
        parts = parts.unionByName(later)
    cols = [c.split(" ")[0] for c in SUMMARY_SCHEMA.split(", ") if not c.startswith("t_id")]
    latest = parts.groupBy("t_id").agg(F.max(F.struct("batch_id", *cols)).alias("_s"))
    return latest.select("t_id", *[F.col(f"_s.{c}").alias(c) for c in cols])


def mark_edit_stream(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream every mark-entry post into the marks; return marks and totals at the end."""
    home = target or sinks.job_run(spark, "mark_edit_stream")
    run_mark_stream(spark, source, home)
    return current_marks(spark, home)


def live_class_summary(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream mark-entry posts and keep class summaries current; return the final ones."""
    home = target or sinks.job_run(spark, "live_class_summary")
    run_mark_stream(spark, source, home, summaries=True)
    return published_summaries(spark, home)
