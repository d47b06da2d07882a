"""Change jobs: validate and apply the form-post logs as batches.

Jobs that change tables write the changed tables, the quarantined posts and
a manifest to a new run folder and return the new state read back from it.
A job stopped half way leaves a run without a manifest, which readers skip;
running it again writes a new complete run with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.functions.marks import clamp_marks, parse_marks
from gradebook.operators import lost_marks as losses
from gradebook.operators import membership, mutations, results, sheets, validation
from gradebook.scheme import DEFAULT
from gradebook.sources import sinks
from gradebook.sources.tables import Database, read_changes, read_tables


def whole_number_marks(spark: SparkSession, source: str) -> DataFrame:
    """Posted marks read as the portal's server reads them: whole numbers only, else NULL."""
    posts = validation.one_per_seq(
        read_changes(spark, source, "mark_edits"), ["seq", *DEFAULT.mark_columns]
    )
    return parse_marks(posts)


def mark_clamping(spark: SparkSession, source: str) -> DataFrame:
    """Posted marks auto-corrected as the entry form does: clamped to 0 and the maximum."""
    posts = validation.one_per_seq(
        read_changes(spark, source, "mark_edits"), ["seq", *DEFAULT.mark_columns]
    )
    return clamp_marks(posts)


def mark_edit_rejections(spark: SparkSession, source: str) -> DataFrame:
    """Invalid mark-entry posts with the fields at fault."""
    return validation.mark_edit_rejections(read_changes(spark, source, "mark_edits"))


def effective_mark_edits(spark: SparkSession, source: str) -> DataFrame:
    """The winning valid post of every edited mark row."""
    return mutations.effective_mark_edits(
        read_tables(spark, source), read_changes(spark, source, "mark_edits")
    )


def mark_edit_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply all mark-entry posts; write new marks and totals, quarantine invalid posts.

    The merged marks are written once, and the new component_marks and
    total_marks snapshots are derived from that written table. Valid posts for
    marks that do not exist are reported, each of them. Returns one row per mark
    row with its marks and total after the batch.
    """
    db = read_tables(spark, source)
    edits = read_changes(spark, source, "mark_edits")
    run = sinks.job_run(spark, "mark_edit_batch", target)
    wins = mutations.last_mark_posts(edits)
    merged_path = f"{run}/marks_after_batch.parquet"
    mutations.merge_winners(db, wins).write.mode("errorifexists").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    sinks.write_tables(
        spark,
        {
            "component_marks": merged.select("adm_no", "subject_code", *DEFAULT.mark_columns),
            "total_marks": mutations.totals_after(db, merged),
            "rejected_posts": validation.mark_edit_rejections(edits),
            "unmatched_posts": mutations.unmatched_mark_posts(db, edits),
        },
        run,
    )
    return merged.drop("touched")


def class_rank_changes(spark: SparkSession, source: str) -> DataFrame:
    """Students whose position in a class moves when all mark-entry posts are applied."""
    db = read_tables(spark, source)
    wins = mutations.last_mark_posts(read_changes(spark, source, "mark_edits"))
    merged = sinks.checkpointed(mutations.merge_winners(db, wins))
    after = db.with_tables(
        component_marks=merged.select("adm_no", "subject_code", *DEFAULT.mark_columns),
        total_marks=mutations.totals_after(db, merged),
    )
    return sheets.rank_changes(membership.class_scores(db), membership.class_scores(after))


def mark_entry_progress(spark: SparkSession, source: str) -> DataFrame:
    """How many marks each class still misses once all posts are applied, and its last post."""
    db = read_tables(spark, source)
    posts = sinks.checkpointed(mutations.last_mark_posts(read_changes(spark, source, "mark_edits")))
    merged = sinks.checkpointed(mutations.merge_winners(db, posts))
    after = db.with_tables(
        component_marks=merged.select("adm_no", "subject_code", *DEFAULT.mark_columns),
        total_marks=mutations.totals_after(db, merged),
    )
    return results.mark_entry_progress(after, posts)


def lost_marks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Marks that a later post wiped; writes them and the posts that would put them back."""
    run = sinks.job_run(spark, "lost_marks", target)
    found = sinks.checkpointed(
        losses.lost_marks(read_tables(spark, source).component_marks, read_changes(spark, source, "mark_edits"))
    )
    sinks.write_tables(
        spark, {"lost_marks": found.drop("final_marks"), "repair_posts": losses.repair_posts(found)}, run
    )
    return spark.read.parquet(f"{run}/lost_marks.parquet")


def refresh_totals(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Recompute every total from its components and write a new total_marks snapshot."""
    db = read_tables(spark, source)
    run = sinks.job_run(spark, "refresh_totals", target)
    sinks.write_tables(spark, {"total_marks": mutations.refresh_totals(db.component_marks)}, run)
    return spark.read.parquet(f"{run}/total_marks.parquet")


def seed_mark_rows(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Create the missing empty mark rows and append them to new mark snapshots.

    Returns the created rows.
    """
    run = sinks.job_run(spark, "seed_mark_rows", target)
    return _write_seeded(spark, read_tables(spark, source), run)


def _write_seeded(spark: SparkSession, db: Database, run: str, **tables: DataFrame) -> DataFrame:
    """Write mark snapshots with the missing rows added, and ``tables``; return those rows."""
    staged = f"{run}/seeded_rows.parquet"
    mutations.seed_mark_rows(db).write.mode("errorifexists").parquet(staged)
    seeded = spark.read.parquet(staged)
    sinks.write_tables(
        spark,
        {
            **tables,
            "component_marks": db.component_marks.unionByName(seeded),
            "total_marks": db.total_marks.unionByName(
                seeded.select("adm_no", "subject_code",
                              F.lit(None).cast("double").alias("total_mark"))
            ),
        },
        run,
    )
    return seeded


def semester_promotion(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Move every student to the next semester and create the mark rows needed there.

    Writes new placements, marks and totals. Returns the placements that remain, each
    with the subjects it got new mark rows in.
    """
    db = read_tables(spark, source)
    moved = mutations.promoted(db.student_class)
    run = sinks.job_run(spark, "semester_promotion", target)
    seeded = _write_seeded(spark, db.with_tables(student_class=moved), run, student_class=moved)
    return mutations.with_new_subjects(spark.read.parquet(f"{run}/student_class.parquet"), seeded)


def student_record_validation(spark: SparkSession, source: str) -> DataFrame:
    """Rejected student posts with every failed rule."""
    return validation.student_record_rejections(
        read_tables(spark, source), read_changes(spark, source, "roster_changes")
    )


def professor_record_validation(spark: SparkSession, source: str) -> DataFrame:
    """Rejected professor posts with every failed rule."""
    return validation.professor_record_rejections(
        read_tables(spark, source), read_changes(spark, source, "staff_changes")
    )


def course_record_validation(spark: SparkSession, source: str) -> DataFrame:
    """Rejected subject and assignment posts with every failed rule."""
    return validation.course_record_rejections(
        read_tables(spark, source), read_changes(spark, source, "course_changes")
    )


def _write_batch(spark: SparkSession, job: str, target: str | None,
                 batch: mutations.TableBatch) -> str:
    run = sinks.job_run(spark, job, target)
    sinks.write_tables(spark, {**batch.tables, "rejected_posts": batch.rejected}, run)
    return run


def student_change_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply student add and edit posts; return every student with their placement."""
    db = read_tables(spark, source)
    batch = mutations.apply_student_changes(db, read_changes(spark, source, "roster_changes"))
    run = _write_batch(spark, "student_change_batch", target, batch)
    written = {t: spark.read.parquet(f"{run}/{t}.parquet")
               for t in ("student_details", "student_class")}
    return mutations.student_rows(written)


def professor_change_batch(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply professor add and edit posts; return every professor after the batch."""
    db = read_tables(spark, source)
    batch = mutations.apply_professor_changes(db, read_changes(spark, source, "staff_changes"))
    run = _write_batch(spark, "professor_change_batch", target, batch)
    return spark.read.parquet(f"{run}/professor.parquet")


def subject_add_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Add new subjects from the course posts; return every subject after the batch."""
    db = read_tables(spark, source)
    batch = mutations.apply_subject_adds(db, read_changes(spark, source, "course_changes"))
    run = _write_batch(spark, "subject_add_batch", target, batch)
    return spark.read.parquet(f"{run}/subject.parquet")


def assignment_add_batch(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add teaching assignments from the course posts; return every assignment after it."""
    db = read_tables(spark, source)
    batch = mutations.apply_assignment_adds(db, read_changes(spark, source, "course_changes"))
    run = _write_batch(spark, "assignment_add_batch", target, batch)
    return spark.read.parquet(f"{run}/t_assignment.parquet")


def removal_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply delete requests with their cascades; return every removed row's table and key."""
    db = read_tables(spark, source)
    batch = mutations.apply_removals(db, read_changes(spark, source, "removals"))
    run = sinks.job_run(spark, "removal_batch", target)
    sinks.write_tables(
        spark,
        {**batch.tables, "removed_rows": batch.removed, "unresolved_requests": batch.unresolved},
        run,
    )
    return spark.read.parquet(f"{run}/removed_rows.parquet")
