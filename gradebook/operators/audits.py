"""Audits of the database snapshot: rules a relational store would have enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.functions.marks import total_of
from gradebook.operators import membership
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.tables import Database


def _pair(a: str, b: str) -> Column:
    return F.concat_ws("|", F.coalesce(F.col(a), F.lit("")), F.coalesce(F.col(b), F.lit("")))


def _findings(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule that a row breaks; ``rows`` has ``table_name`` and ``row_key``."""
    broken = F.array_compact(F.array(*(F.when(cond, F.lit(rule)) for rule, cond in rules.items())))
    return rows.select("table_name", F.explode(broken).alias("rule"), "row_key")


def _repeated(*key: str) -> Column:
    """Whether the table has another row with this key; a key with a NULL in it repeats nothing."""
    there = reduce(Column.__and__, (F.col(k).isNotNull() for k in key))
    return there & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)


def integrity_audit(db: Database) -> DataFrame:
    """Orphan rows and duplicate keys across the seven tables, each finding once.

    The four tables about students are read once and brought together by student, where
    counts per student and per mark key settle all their rules.
    """
    subjects = db.subject.select(code("subject_code").alias("subject")).dropna().distinct()
    known_subjects = subjects.withColumn("known_subject", F.lit(True))
    known_professors = db.professor.select("p_id").dropna().distinct().withColumn("known_professor", F.lit(True))
    no_subject = F.lit(None).cast("string")

    def of_student(table: str, subject: Column, key: Column) -> DataFrame:
        return getattr(db, table).select(
            F.lit(table).alias("table_name"), key.alias("row_key"), code("adm_no").alias("adm"), subject.alias("subject")
        )

    people = [of_student(t, no_subject, F.col("adm_no")) for t in ("student_details", "student_class")]
    marks = [
        of_student(t, code("subject_code"), _pair("adm_no", "subject_code")) for t in ("component_marks", "total_marks")
    ]
    table = F.col("table_name")
    is_mark = table.isin("component_marks", "total_marks")
    whole_key = F.col("adm").isNotNull() & (F.col("subject").isNotNull() | ~is_mark)

    def found(name: str, *key: str) -> Column:
        return F.count_if(table == name).over(Window.partitionBy(*key)) > 0

    # Dealt by student once; from the narrowest groups to the widest, one order of the rows serves all.
    rows = (
        reduce(DataFrame.unionByName, people + marks)
        .join(known_subjects, "subject", "left")
        .repartition("adm")
        .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("adm", "subject", "table_name")))
        .withColumn("has_marks", found("component_marks", "adm", "subject"))
        .withColumn("has_student", found("student_details", "adm"))
    )
    of_students = _findings(rows, {
        "unknown_student": (table != "student_details") & (F.col("adm").isNull() | ~F.col("has_student")),
        "unknown_subject": (table == "component_marks") & F.col("known_subject").isNull(),
        "no_mark_row": (table == "total_marks") & (~whole_key | ~F.col("has_marks")),
        "duplicate_key": whole_key & (F.col("copies") > 1),
    })
    assignments = (
        db.t_assignment.select(
            F.lit("t_assignment").alias("table_name"), F.col("t_id").cast("string").alias("row_key"),
            "t_id", "p_id", code("subject_code").alias("subject"),
        )
        .withColumn("repeated", _repeated("t_id"))
        .join(known_professors, "p_id", "left").join(known_subjects, "subject", "left")
    )
    of_assignments = _findings(assignments, {
        "unknown_professor": F.col("known_professor").isNull(),
        "unknown_subject": F.col("known_subject").isNull(),
        "duplicate_key": F.col("repeated"),
    })
    professors = db.professor.select(
        F.lit("professor").alias("table_name"), F.col("p_id").cast("string").alias("row_key"), F.col("p_id").alias("key")
    ).withColumn("repeated", _repeated("key")).drop("key")
    offered = db.subject.select(
        F.lit("subject").alias("table_name"), F.col("subject_code").alias("row_key"), code("subject_code").alias("key")
    ).withColumn("repeated", _repeated("key")).drop("key")
    others = _findings(professors.unionByName(offered), {"duplicate_key": F.col("repeated")})
    return of_students.unionByName(of_assignments).unionByName(others).distinct()


def total_mismatch_audit(db: Database, scheme: Scheme = DEFAULT) -> DataFrame:
    """Totals that disagree with their components, are missing, or lack a mark row."""
    cm = db.component_marks.select(
        code("adm_no").alias("adm_no"), code("subject_code").alias("subject_code"),
        total_of(*scheme.mark_columns).alias("computed_total"), F.lit(True).alias("_cm"),
    )
    tm = db.total_marks.select(
        code("adm_no").alias("adm_no"), code("subject_code").alias("subject_code"),
        F.col("total_mark").alias("stored_total"), F.lit(True).alias("_tm"),
    )
    both = cm.join(tm, ["adm_no", "subject_code"], "full")
    issue = (
        F.when(F.col("_tm").isNull(), F.lit("missing_total"))
        .when(F.col("_cm").isNull(), F.lit("no_mark_row"))
        .when(~F.col("stored_total").eqNullSafe(F.col("computed_total")), F.lit("mismatch"))
    )
    return both.select(
        "adm_no", "subject_code", "stored_total", "computed_total", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def stale_mark_rows(db: Database) -> DataFrame:
    """Mark rows that no class of the student's current placement covers."""
    cm = db.component_marks.select(
        "adm_no", "subject_code", code("adm_no").alias("_adm"),
        code("subject_code").alias("class_subject"),
    )
    placed = db.student_class.select(
        code("adm_no").alias("_adm"), code("branch_id").alias("class_branch"), "sem_number",
        F.lit(True).alias("_placed"),
    )
    keys = membership.class_keys(db).withColumn("_covered", F.lit(True))
    with_class = cm.join(placed, "_adm", "left").join(keys, list(membership.CLASS_KEY), "left")
    return with_class.where(F.col("_covered").isNull()).select(
        "adm_no",
        "subject_code",
        F.when(F.col("_placed").isNull(), F.lit("no_placement"))
        .otherwise(F.lit("no_class")).alias("reason"),
    )


def enrolment_gaps(db: Database) -> DataFrame:
    """Placed students without a mark row for the subject of a class they belong to.

    One row per class and placement, codes as stored. A class without a subject
    has no gaps, and a mark row without marks is none.
    """
    placed = db.student_class.select(
        "adm_no", "roll_number", "sem_number", code("branch_id").alias("class_branch"),
        code("adm_no").alias("_adm"),
    )
    taught = membership.classes(db).where(F.col("class_subject").isNotNull())
    have = db.component_marks.select(
        code("adm_no").alias("_adm"), code("subject_code").alias("class_subject")
    )
    due = taught.join(placed, ["class_branch", "sem_number"])
    return due.join(have, ["_adm", "class_subject"], "left_anti").select(
        "t_id", "p_id", "subject_code", "adm_no", "roll_number"
    )
