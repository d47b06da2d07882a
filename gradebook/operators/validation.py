"""Validation of form posts.

Each function takes a change log with one row per post and returns it with
normalised fields, a ``reasons`` array naming every failed rule in a fixed
order (empty when the post is accepted) and an ``accepted`` flag. Posts
delivered twice with the same ``seq`` are exact copies and count once.

Rules that depend on other posts of the batch ("an accepted add of lower
seq") are evaluated with one aggregation per key, joined back, never by
comparing posts pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import as_int, as_long, code, given, strip
from gradebook.functions.marks import bad_mark_fields, marks_are_valid, posted_mark
from gradebook.operators.ranking import rank_rows
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.tables import Database

# Value lists of the add forms.
GENDERS = ("Male", "Female", "Other")
STUDENT_STATUSES = ("Active", "Inactive")
DESIGNATIONS = (
    "Assistant Professor",
    "Associate Professor",
    "Professor",
    "Senior Lecturer",
    "Department Head",
)
PROFESSOR_STATUSES = ("Active", "On Leave", "Inactive")

EMAIL_SHAPE = r"^[^@]+@[^@]+$"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def one_per_seq(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop repeated deliveries, keeping ``columns`` (all by default).

    Rows with equal seq are exact copies, so a plain ``distinct`` over the
    kept columns (seq among them) leaves one row per seq. It is planned as a
    hash aggregation with map-side de-duplication, where ``dropDuplicates``
    on seq alone would sort every row to pick its first values.
    """
    kept = posts if columns is None else posts.select(*columns)
    return kept.distinct()


def _reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )


def _valid_date(c: Column) -> Column:
    return c.rlike(DATE_SHAPE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _first_clean(posts: DataFrame, key: str, clean: Column) -> DataFrame:
    """Per key, the lowest seq among posts that pass every rule except the duplicate rule."""
    first = (
        posts.where(clean)
        .groupBy(key)
        .agg(F.min("seq").alias("_first_clean"))
    )
    return posts.join(first, key, "left")


# Mark-entry posts ----------------------------------------------------------


def mark_posts(
    edits: DataFrame, scheme: Scheme = DEFAULT, dedupe: bool = True, extra: list[str] = ()
) -> DataFrame:
    """Mark-entry posts, one per seq, with the normalised key, parsed marks and bad fields.

    ``dedupe=False`` leaves repeated deliveries to the caller (streams remove
    them within their watermark); ``extra`` columns are carried along.
    """
    fields = {c: F.col(c) for c in scheme.mark_columns}
    accepted = marks_are_valid(fields, scheme)
    needed = [*extra, "seq", "submitted_at", "adm_no", "sub_code", *scheme.mark_columns]
    return (one_per_seq(edits, needed) if dedupe else edits).select(
        *extra,
        "seq",
        "submitted_at",
        "adm_no",
        "sub_code",
        code("adm_no").alias("adm"),
        code("sub_code").alias("subject"),
        *[posted_mark(c).alias(f"new_{c}") for c in scheme.mark_columns],
        # Faults are named only where there are any: listing them costs far more than the check.
        F.when(accepted, F.array().cast("array<string>")).otherwise(bad_mark_fields(fields, scheme)).alias("bad_fields"),
        accepted.alias("accepted"),
    )


def mark_edit_rejections(edits: DataFrame, scheme: Scheme = DEFAULT) -> DataFrame:
    """Invalid mark-entry posts with the fields at fault."""
    return (
        mark_posts(edits, scheme)
        .where(~F.col("accepted"))
        .select("seq", "adm_no", "sub_code", "bad_fields")
    )


# Student add and edit posts ------------------------------------------------


def roster_posts(db: Database, changes: DataFrame) -> DataFrame:
    """Student posts with normalised fields, reasons and the accepted flag.

    Posts may span several days, in a ``day`` column: they then count in
    (day, seq) order, and an edit may name a student added on the same or an
    earlier day, exactly as if each day's posts were applied on their own.
    """
    day = F.unix_date("day") if "day" in changes.columns else F.lit(0)
    p = one_per_seq(changes).select(
        day.alias("_day"),
        "seq",
        "submitted_at",
        F.col("action").alias("action_given"),
        F.col("adm_no").alias("adm_no_given"),
        F.lower(strip("action")).alias("action"),
        F.upper(given("adm_no")).alias("adm_no"),
        given("admission_year").alias("admission_year_text"),
        given("name").alias("name"),
        given("gender").alias("gender"),
        given("dob").alias("dob_text"),
        given("email_id").alias("email_id"),
        given("status").alias("status"),
        given("form").alias("form"),
        given("address").alias("address"),
        F.upper(given("branch_id")).alias("branch_id"),
        given("sem_number").alias("sem_text"),
        given("roll_number").alias("roll_text"),
        given("reg_number").alias("reg_number"),
    )
    p = p.select(
        "*",
        as_int("admission_year_text").alias("admission_year"),
        as_int("sem_text").alias("sem_number"),
        as_int("roll_text").alias("roll_number"),
        F.when(_valid_date(F.col("dob_text")), F.to_date("dob_text", "yyyy-MM-dd")).alias("dob"),
    )
    known = db.student_details.select(code("adm_no").alias("adm_no")).distinct().withColumn(
        "_known", F.lit(True)
    )
    p = p.join(known, "adm_no", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))

    is_add = F.col("action") == "add"
    is_edit = F.col("action") == "edit"
    bad_sem_add = F.col("sem_number").isNull() | ~F.col("sem_number").between(1, 8)
    bad_sem_edit = F.col("sem_text").isNotNull() & F.col("sem_number").isNull()
    bad_roll = F.col("roll_text").isNotNull() & F.col("roll_number").isNull()
    bad_dob = F.col("dob_text").isNotNull() & F.col("dob").isNull()
    bad_email = F.col("email_id").isNotNull() & ~F.col("email_id").rlike(EMAIL_SHAPE)
    bad_gender = F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS)
    bad_status = F.col("status").isNotNull() & ~F.col("status").isin(*STUDENT_STATUSES)
    add_rules = [
        ("missing_adm_no", F.col("adm_no").isNull()),
        ("bad_admission_year", F.col("admission_year").isNull()),
        ("missing_name", F.col("name").isNull()),
        ("missing_branch", F.col("branch_id").isNull()),
        ("bad_sem_number", bad_sem_add),
        ("bad_roll_number", bad_roll),
        ("bad_dob", bad_dob),
        ("bad_email", bad_email),
        ("bad_gender", bad_gender),
        ("bad_status", bad_status),
    ]
    # An add that passes every other rule and names a new student; the first
    # such add of each adm_no is accepted, later ones are duplicates.
    clean_add = is_add & (F.size(_reasons(*add_rules)) == 0) & ~F.col("_known")
    p = p.withColumn("_order", F.struct("_day", "seq"))
    first = p.where(clean_add).groupBy("adm_no").agg(F.min("_order").alias("_first_clean"))
    p = p.join(first, "adm_no", "left")
    duplicate = F.col("_known") | (F.col("_first_clean") < F.col("_order"))
    added_on = F.col("_first_clean._day")
    exists_after_adds = F.col("_known") | F.coalesce(added_on <= F.col("_day"), F.lit(False))
    reasons = (
        F.when(is_add, _reasons(*add_rules, ("duplicate_adm_no", duplicate)))
        .when(
            is_edit,
            _reasons(
                ("missing_name", F.col("name").isNull()),
                ("bad_sem_number", bad_sem_edit),
                ("bad_roll_number", bad_roll),
                ("bad_dob", bad_dob),
                ("unknown_adm_no", F.col("adm_no").isNull() | ~exists_after_adds),
            ),
        )
        .otherwise(F.array(F.lit("bad_action")))
    )
    return p.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def student_record_rejections(db: Database, changes: DataFrame) -> DataFrame:
    return (
        roster_posts(db, changes)
        .where(~F.col("accepted"))
        .select("seq", F.col("action_given").alias("action"),
                F.col("adm_no_given").alias("adm_no"), "reasons")
    )


# Professor add and edit posts ----------------------------------------------


def staff_posts(db: Database, changes: DataFrame) -> DataFrame:
    """Professor posts with normalised fields, reasons and the accepted flag.

    Posts may span several days, in a ``day`` column: accepted adds then get
    their ids (``_new_id``) in (day, seq) order, and an edit may name a
    professor added on an earlier day, as if each day were applied on its own.
    """
    multi_day = "day" in changes.columns
    day = F.unix_date("day") if multi_day else F.lit(0)
    p = one_per_seq(changes).select(
        day.alias("_day"),
        "seq",
        "submitted_at",
        F.col("action").alias("action_given"),
        F.col("p_id").alias("p_id_given"),
        F.lower(strip("action")).alias("action"),
        as_long("p_id").alias("p_id"),
        given("name").alias("name"),
        given("email").alias("email"),
        given("phone").alias("phone"),
        given("designation").alias("designation"),
        given("status").alias("status"),
        given("password_hash").alias("password_hash"),
    )
    known = db.professor.select("p_id").where(F.col("p_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    p = p.join(known, "p_id", "left")
    is_add = F.col("action") == "add"
    is_edit = F.col("action") == "edit"
    add_reasons = _reasons(
        ("missing_name", F.col("name").isNull()),
        ("bad_email", F.col("email").isNull() | ~F.col("email").rlike(EMAIL_SHAPE)),
        ("missing_password", F.col("password_hash").isNull()),
        ("bad_designation",
         F.col("designation").isNotNull() & ~F.col("designation").isin(*DESIGNATIONS)),
        ("bad_status",
         F.col("status").isNotNull() & ~F.col("status").isin(*PROFESSOR_STATUSES)),
    )
    unknown = F.col("_known").isNull()
    if multi_day:
        top = db.professor.agg(F.coalesce(F.max("p_id"), F.lit(0))).scalar()
        ids = rank_rows(
            p.where(is_add & (F.size(add_reasons) == 0)).select("_day", "seq"),
            [F.col("_day").asc(), F.col("seq").asc()], name="_rank",
        ).select((top + F.col("_rank")).alias("_new_id"), "_day", "seq")
        p = p.join(ids, ["_day", "seq"], "left")
        added = ids.select(F.col("_new_id").alias("p_id"), F.col("_day").alias("_add_day"))
        p = p.join(added, "p_id", "left")
        unknown = unknown & ~F.coalesce(F.col("_add_day") < F.col("_day"), F.lit(False))
    reasons = (
        F.when(is_add, add_reasons)
        .when(
            is_edit,
            _reasons(
                ("missing_name", F.col("name").isNull()),
                ("unknown_p_id", unknown),
            ),
        )
        .otherwise(F.array(F.lit("bad_action")))
    )
    return p.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def professor_record_rejections(db: Database, changes: DataFrame) -> DataFrame:
    return (
        staff_posts(db, changes)
        .where(~F.col("accepted"))
        .select("seq", F.col("action_given").alias("action"),
                F.col("p_id_given").alias("p_id"), "reasons")
    )


# Subject and assignment add posts ------------------------------------------


def course_posts(db: Database, changes: DataFrame) -> DataFrame:
    """Subject and assignment posts with normalised fields, reasons and accepted flag."""
    p = one_per_seq(changes).select(
        "seq",
        "submitted_at",
        F.col("kind").alias("kind_given"),
        F.col("subject_code").alias("subject_code_given"),
        F.lower(strip("kind")).alias("kind"),
        F.upper(given("subject_code")).alias("subject_code"),
        given("subject_name").alias("subject_name"),
        given("p_id").alias("p_id_text"),
        as_long("p_id").alias("p_id"),
        F.upper(given("branch_id")).alias("branch_id"),
        given("sem_number").alias("sem_text"),
        as_int("sem_number").alias("sem_number"),
        given("academic_year").alias("academic_year"),
    )
    subjects = db.subject.select(code("subject_code").alias("subject_code")).where(
        F.col("subject_code").isNotNull()
    ).distinct().withColumn("_known_subject", F.lit(True))
    profs = db.professor.select("p_id").where(F.col("p_id").isNotNull()).distinct().withColumn(
        "_known_prof", F.lit(True)
    )
    p = p.join(subjects, "subject_code", "left").join(profs, "p_id", "left")
    known_subject = F.coalesce("_known_subject", F.lit(False))
    is_subject = F.col("kind") == "subject"
    is_assignment = F.col("kind") == "assignment"
    subject_rules = [
        ("missing_code", F.col("subject_code").isNull()),
        ("missing_name", F.col("subject_name").isNull()),
    ]
    clean_subject = is_subject & (F.size(_reasons(*subject_rules)) == 0) & ~known_subject
    p = _first_clean(p, "subject_code", clean_subject)
    duplicate = F.col("subject_code").isNotNull() & (
        known_subject | (F.col("_first_clean") < F.col("seq"))
    )
    reasons = (
        F.when(is_subject, _reasons(*subject_rules, ("duplicate_code", duplicate)))
        .when(
            is_assignment,
            _reasons(
                ("unknown_professor", F.col("_known_prof").isNull()),
                ("unknown_subject", ~known_subject),
                ("missing_branch", F.col("branch_id").isNull()),
                ("bad_sem_number",
                 F.col("sem_number").isNull() | ~F.col("sem_number").between(1, 8)),
                ("missing_year", F.col("academic_year").isNull()),
            ),
        )
        .otherwise(F.array(F.lit("bad_kind")))
    )
    return p.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def course_record_rejections(db: Database, changes: DataFrame) -> DataFrame:
    return (
        course_posts(db, changes)
        .where(~F.col("accepted"))
        .select("seq", F.col("kind_given").alias("kind"),
                F.col("subject_code_given").alias("subject_code"), "reasons")
    )
