"""Class membership: which students' marks belong to which class.

A class is one ``t_assignment`` row. Its members are the students placed (in
``student_class``) in the class's branch and semester who have a
``student_details`` row and both a ``component_marks`` and a ``total_marks`` row
for the class's subject. Codes compare trimmed and upper-cased; academic year
and student status play no part, so two assignments of the same subject,
branch and semester share their members and marks.

Plan shape. The student-side tables are joined first, all on ``adm_no``: a
student has a handful of mark rows, so partitioning by student never skews.
Only then is the (much smaller) assignment table joined on the class key
``(subject, branch, semester)``. That last join is where a very large class
concentrates rows; adaptive execution either broadcasts the assignment side
when its measured size is small or splits skewed partitions of the mark side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.functions.marks import percentage
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.tables import Database

MARKS = ("assignment_marks", "attendance_marks", "series_one", "series_two")
CLASS_KEY = ("class_subject", "class_branch", "sem_number")


def placements(db: Database) -> DataFrame:
    """Placed students with details: one row per student_class row that has a student."""
    sc = db.student_class.select(
        code("adm_no").alias("adm"),
        code("branch_id").alias("class_branch"),
        "sem_number",
        "roll_number",
    )
    sd = db.student_details.select(code("adm_no").alias("adm"), "adm_no", "name")
    return sc.join(sd, "adm")


def mark_rows(db: Database) -> DataFrame:
    """Component marks joined with their stored totals on the normalised key."""
    cm = db.component_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("class_subject"), *MARKS
    )
    tm = db.total_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("class_subject"), "total_mark"
    )
    return cm.join(tm, ["adm", "class_subject"])


def student_marks(db: Database) -> DataFrame:
    """Every mark row of a placed student that could belong to a class.

    Columns: adm, class_subject, class_branch, sem_number, adm_no, name,
    roll_number, the four marks and total_mark.
    """
    return placements(db).join(mark_rows(db), "adm")


def classes(db: Database) -> DataFrame:
    """Assignment rows with their normalised class key next to the stored values."""
    return db.t_assignment.select(
        "t_id",
        "p_id",
        "subject_code",
        "branch_id",
        "sem_number",
        "academic_year",
        code("subject_code").alias("class_subject"),
        code("branch_id").alias("class_branch"),
    )


def class_keys(db: Database) -> DataFrame:
    """Distinct normalised class keys that at least one assignment teaches."""
    return classes(db).select(*CLASS_KEY).where(
        F.col("class_subject").isNotNull()
        & F.col("class_branch").isNotNull()
        & F.col("sem_number").isNotNull()
    ).distinct()


def covered_marks(db: Database) -> DataFrame:
    """Mark rows of placed students that at least one class covers, each once.

    A semi join against the distinct class keys, so marks shared by repeated
    assignments are not multiplied.
    """
    return student_marks(db).join(class_keys(db), list(CLASS_KEY), "left_semi")


def class_scores(db: Database, scheme: Scheme = DEFAULT) -> DataFrame:
    """One row per class and member: the shared input of class reports and mark sheets."""
    joined = classes(db).join(student_marks(db), list(CLASS_KEY))
    return joined.select(
        "t_id",
        "p_id",
        "subject_code",
        "branch_id",
        "sem_number",
        "academic_year",
        "adm_no",
        "roll_number",
        "name",
        *MARKS,
        "total_mark",
        percentage("total_mark", scheme).alias("percentage"),
    )


def select_class(
    scores: DataFrame,
    subject_code: str | None = None,
    p_id: int | None = None,
    sem_number: int | None = None,
    t_id: int | None = None,
) -> DataFrame:
    """Rows of the classes matching every given parameter; omitted ones do not filter."""
    cond = F.lit(True)
    if t_id is not None:
        cond = cond & (F.col("t_id") == F.lit(int(t_id)))
    if p_id is not None:
        cond = cond & (F.col("p_id") == F.lit(int(p_id)))
    if sem_number is not None:
        cond = cond & (F.col("sem_number") == F.lit(int(sem_number)))
    if subject_code is not None:
        cond = cond & (code("subject_code") == code(F.lit(subject_code)))
    return scores.where(cond)
