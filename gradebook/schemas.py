"""Declared schemas of the marks database and of the form-post change logs.

Every table is read with one of these schemas, never with inference, so a file
with a drifting column type fails at read time instead of in a later join.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENT_DETAILS = _struct(
    ("adm_no", S), ("admission_year", I), ("name", S), ("gender", S), ("status", S),
    ("form", S), ("dob", DT), ("email_id", S), ("address", S),
)
STUDENT_CLASS = _struct(
    ("adm_no", S), ("branch_id", S), ("sem_number", I), ("roll_number", I), ("reg_number", S),
)
PROFESSOR = _struct(
    ("p_id", L), ("name", S), ("email", S), ("phone", S), ("status", S),
    ("designation", S), ("password_hash", S),
)
SUBJECT = _struct(("subject_code", S), ("subject_name", S))
T_ASSIGNMENT = _struct(
    ("t_id", L), ("p_id", L), ("subject_code", S), ("academic_year", S),
    ("branch_id", S), ("sem_number", I),
)
COMPONENT_MARKS = _struct(
    ("adm_no", S), ("subject_code", S), ("assignment_marks", D), ("attendance_marks", D),
    ("series_one", D), ("series_two", D),
)
TOTAL_MARKS = _struct(("adm_no", S), ("subject_code", S), ("total_mark", D))

# The seven database tables, in the order snapshots list them.
DATABASE = {
    "student_details": STUDENT_DETAILS,
    "student_class": STUDENT_CLASS,
    "professor": PROFESSOR,
    "subject": SUBJECT,
    "t_assignment": T_ASSIGNMENT,
    "component_marks": COMPONENT_MARKS,
    "total_marks": TOTAL_MARKS,
}

_LOG_HEAD = (("seq", L), ("submitted_at", TS))

MARK_EDITS = _struct(
    *_LOG_HEAD, ("adm_no", S), ("sub_code", S), ("assignment_marks", S),
    ("attendance_marks", S), ("series_one", S), ("series_two", S), ("redirect_url", S),
)
ROSTER_CHANGES = _struct(
    *_LOG_HEAD, ("action", S), ("adm_no", S), ("admission_year", S), ("name", S),
    ("gender", S), ("dob", S), ("email_id", S), ("status", S), ("form", S), ("address", S),
    ("branch_id", S), ("sem_number", S), ("roll_number", S), ("reg_number", S),
)
STAFF_CHANGES = _struct(
    *_LOG_HEAD, ("action", S), ("p_id", S), ("name", S), ("email", S), ("phone", S),
    ("designation", S), ("status", S), ("password_hash", S),
)
COURSE_CHANGES = _struct(
    *_LOG_HEAD, ("kind", S), ("subject_code", S), ("subject_name", S), ("p_id", S),
    ("branch_id", S), ("sem_number", S), ("academic_year", S),
)
REMOVALS = _struct(*_LOG_HEAD, ("kind", S), ("target", S))

# The five change logs: form posts with every field as text.
CHANGE_LOGS = {
    "mark_edits": MARK_EDITS,
    "roster_changes": ROSTER_CHANGES,
    "staff_changes": STAFF_CHANGES,
    "course_changes": COURSE_CHANGES,
    "removals": REMOVALS,
}

ALL_TABLES = {**DATABASE, **CHANGE_LOGS}

# Columns that hold codes; they are compared trimmed and upper-cased everywhere.
CODE_COLUMNS = ("adm_no", "subject_code", "branch_id")

MARK_COLUMNS = ("assignment_marks", "attendance_marks", "series_one", "series_two")
