"""Directories, pickers, lookups and dashboards of the administration pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code, strip
from gradebook.functions.display import (
    dash_if_missing,
    dash_if_zero,
    initial,
    professor_status_class,
    status_or_unknown,
    student_status_class,
)
from gradebook.operators import reports
from gradebook.operators.ranking import rank_rows
from gradebook.sources.tables import Database

STUDENT_DIRECTORY_COLUMNS = (
    "adm_no", "admission_year", "name", "gender", "status", "form", "dob", "email_id",
    "address", "branch_id", "sem_number", "roll_number", "reg_number",
)
PROFESSOR_COLUMNS = ("p_id", "name", "email", "phone", "status", "designation")


def teaching_load(db: Database, p_id: int | None = None) -> DataFrame:
    """Assignments whose professor and subject both exist, with their names."""
    ta = db.t_assignment.select(
        "t_id", "p_id", "sem_number", "subject_code", "branch_id", "academic_year",
        code("subject_code").alias("_subject"),
    )
    if p_id is not None:
        ta = ta.where(F.col("p_id") == F.lit(int(p_id)))
    prof = db.professor.select("p_id", F.col("name").alias("professor_name"))
    subj = db.subject.select(code("subject_code").alias("_subject"), "subject_name")
    return ta.join(prof, "p_id").join(subj, "_subject").drop("_subject")


def teaching_load_rows(db: Database, p_id: int | None = None) -> DataFrame:
    return teaching_load(db, p_id).select(
        "t_id", "p_id", "sem_number", "subject_code", "branch_id", "professor_name",
        "subject_name",
    )


def professor_display_name(db: Database) -> DataFrame:
    """Per professor: the stored name when they teach at least one class, else 'Professor'."""
    taught = teaching_load(db).groupBy("p_id").agg(F.count(F.lit(1)).alias("n_classes"))
    joined = db.professor.select("p_id", "name").join(taught, "p_id", "left")
    display = F.when(F.col("n_classes") > 0, F.col("name")).otherwise(F.lit("Professor"))
    return joined.select("p_id", display.alias("display_name"))


def professor_dashboard(db: Database) -> DataFrame:
    """One header per professor: display name, initial, classes taught, students enrolled."""
    sizes = reports.class_size(db)
    load = teaching_load(db).select("p_id", "t_id").join(sizes, "t_id", "left")
    per_prof = load.groupBy("p_id").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.sum(F.coalesce("n_students", F.lit(0))).alias("n_students"),
    )
    joined = db.professor.select("p_id", "name").join(per_prof, "p_id", "left")
    display = F.when(F.col("n_classes") > 0, F.col("name")).otherwise(F.lit("Professor"))
    return joined.select(
        "p_id",
        display.alias("display_name"),
        initial(display).alias("initial"),
        F.coalesce("n_classes", F.lit(0)).cast("long").alias("n_classes"),
        F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
    )


def student_directory(db: Database) -> DataFrame:
    """Every student with their placement; unplaced students keep NULL placement columns."""
    sd = db.student_details.withColumn("_adm", code("adm_no"))
    sc = db.student_class.select(
        code("adm_no").alias("_adm"), "branch_id", "sem_number", "roll_number", "reg_number"
    )
    return sd.join(sc, "_adm", "left").select(*STUDENT_DIRECTORY_COLUMNS)


def assignment_directory(db: Database) -> DataFrame:
    """Assignments with professor and subject names; position 1 is the newest id."""
    load = teaching_load(db).select(
        "t_id", "branch_id", "sem_number", "academic_year", "professor_name", "subject_code",
        "subject_name",
    )
    return rank_rows(load, [F.col("t_id").desc()])


def professor_directory(db: Database) -> DataFrame:
    """All professors in lower-cased name order, then p_id; never the password hash."""
    prof = db.professor.select(*PROFESSOR_COLUMNS)
    return rank_rows(prof, [F.lower("name").asc_nulls_last(), F.col("p_id").asc_nulls_last()])


def entity_counts(db: Database) -> DataFrame:
    """The four row counts of the administrator dashboard, in one row.

    One aggregation over the tagged union of the four tables, so the counts
    are combined map-side and no join is needed.
    """
    tagged = [
        db.student_details.select(F.lit(1).alias("_t")),
        db.professor.select(F.lit(2).alias("_t")),
        db.subject.select(F.lit(3).alias("_t")),
        db.t_assignment.select(F.lit(4).alias("_t")),
    ]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    names = ("total_students", "total_professors", "total_subjects", "total_assignments")
    return union.agg(
        *[F.count_if(F.col("_t") == i + 1).alias(n) for i, n in enumerate(names)]
    )


def professor_options(db: Database) -> DataFrame:
    """Every professor's id and name for the assignment form's picker."""
    return db.professor.select("p_id", "name")


def subject_options(db: Database) -> DataFrame:
    """Subject code, name and the picker label 'code — name' (a NULL name is empty)."""
    label = F.concat(
        F.coalesce("subject_code", F.lit("")), F.lit(" — "), F.coalesce("subject_name", F.lit(""))
    )
    return db.subject.select("subject_code", "subject_name", label.alias("label"))


def subject_lookup(db: Database, codes: DataFrame) -> DataFrame:
    """Subject name for each distinct probe code; '' when no subject matches.

    ``codes`` has one column ``code``. A matched subject with a NULL name gives NULL.
    """
    probes = codes.select("code").where(F.col("code").isNotNull()).distinct()
    subj = db.subject.select(
        code("subject_code").alias("_subject"), "subject_name", F.lit(True).alias("_hit")
    )
    joined = probes.withColumn("_subject", code("code")).join(subj, "_subject", "left")
    return joined.select(
        "code",
        F.when(F.col("_hit"), F.col("subject_name")).otherwise(F.lit("")).alias("subject_name"),
    )


def professor_by_email(db: Database, emails: DataFrame) -> DataFrame:
    """For each distinct probe email, the matching professor with the lowest p_id.

    Emails compare trimmed and lower-cased; probes without a match give no row.
    """
    probes = (
        emails.select("email")
        .where(F.col("email").isNotNull() & (strip("email") != ""))
        .distinct()
        .withColumn("_email", F.lower(strip("email")))
    )
    prof = db.professor.where(F.col("p_id").isNotNull()).select(
        F.lower(strip("email")).alias("_email"), F.struct("p_id", "name").alias("_p")
    )
    first = prof.groupBy("_email").agg(F.min("_p").alias("_p"))
    return probes.join(first, "_email").select("email", "_p.p_id", "_p.name")


def student_directory_export(directory: DataFrame) -> DataFrame:
    """The student directory as page text: '-' for missing branch or semester, 'Unknown' status."""
    return directory.select(
        "adm_no",
        "name",
        dash_if_missing("branch_id").alias("branch_id"),
        dash_if_zero("sem_number").alias("sem_number"),
        status_or_unknown("status").alias("status"),
    )


def professor_directory_export(db: Database) -> DataFrame:
    """The professor directory as page text, without the password hash."""
    return db.professor.select(
        F.col("p_id").cast("string").alias("p_id"),
        "name",
        dash_if_missing("email").alias("email"),
        dash_if_missing("designation").alias("designation"),
        dash_if_missing("phone").alias("phone"),
        status_or_unknown("status").alias("status"),
    )


def status_classes(db: Database) -> DataFrame:
    """Display group of every student's and professor's status."""
    students = db.student_details.select(
        F.lit("student").alias("entity"),
        F.col("adm_no").alias("entity_key"),
        "status",
        student_status_class("status").alias("status_class"),
    )
    profs = db.professor.select(
        F.lit("professor").alias("entity"),
        F.col("p_id").cast("string").alias("entity_key"),
        "status",
        professor_status_class("status").alias("status_class"),
    )
    return students.unionByName(profs)
