"""Mark-entry progress and exam slots."""

from __future__ import annotations

import itertools
import random

from gradebook.operators import membership
from gradebook.operators.timetable import slots
from gradebook.plans import changes, reports
from gradebook.sources.tables import read_tables
from tests.oracle import duckdb_result


def _core(conflicts):
    """Largest k so that a group exists whose every member conflicts with k others of it."""
    best = 0
    for k in range(1, len(conflicts)):
        group = set(conflicts)
        while drop := {s for s in group if len(conflicts[s] & group) < k}:
            group -= drop
        if not group:
            break
        best = k
    return best


def _check(placed, conflicts):
    assert set(placed) == set(conflicts)
    assert all(placed[a] != placed[b] for a in conflicts for b in conflicts[a])
    assert sorted(set(placed.values())) == list(range(1, max(placed.values()) + 1))
    assert max(placed.values()) <= _core(conflicts) + 1


def test_slots_of_random_conflicts():
    rng = random.Random(4)
    for size in (1, 2, 7, 20, 20, 20):
        names = [f"S{n}" for n in range(size)]
        conflicts = {n: set() for n in names}
        for a, b in itertools.combinations(names, 2):
            if rng.random() < 0.3:
                conflicts[a].add(b)
                conflicts[b].add(a)
        _check(slots(conflicts), conflicts)
    assert slots({}) == {}


def test_no_student_sits_two_exams_at_once(spark, sf001, odd):
    for source in (sf001, odd):
        taken = membership.covered_marks(read_tables(spark, source)).select("adm", "class_subject").distinct().collect()
        by_student, students = {}, {}
        for adm, subject in taken:
            by_student.setdefault(adm, set()).add(subject)
            students[subject] = students.get(subject, 0) + 1
        conflicts = {subject: set() for subject in students}
        for subjects in by_student.values():
            for subject in subjects:
                conflicts[subject] |= subjects - {subject}
        rows = reports.series_exam_timetable(spark, source).collect()
        assert {r["subject_code"]: r["n_students"] for r in rows} == students
        _check({r["subject_code"]: r["slot"] for r in rows}, conflicts)


def test_progress_adds_up_with_the_marks_after_all_posts(spark, sf001):
    found = changes.mark_entry_progress(spark, sf001).toPandas().set_index("t_id")
    marks = changes.mark_edit_batch(spark, sf001).toPandas()
    marks["key"] = marks.adm_no.str.strip().str.upper() + "|" + marks.subject_code.str.strip().str.upper()
    posts = changes.effective_mark_edits(spark, sf001).toPandas()
    touched = set(posts.adm_no + "|" + posts.subject_code)
    bad = {r["seq"] for r in changes.mark_edit_rejections(spark, sf001).collect()}
    times = duckdb_result(sf001, "SELECT seq, upper(trim(adm_no)) || '|' || upper(trim(sub_code)) AS key, submitted_at FROM mark_edits")
    last = times[~times.seq.isin(bad)].groupby("key").submitted_at.max()
    had = set(duckdb_result(sf001, "SELECT upper(trim(adm_no)) || '|' || upper(trim(subject_code)) AS key FROM total_marks").key)
    pairs = duckdb_result(sf001, """
        SELECT t.t_id, upper(trim(c.adm_no)) || '|' || upper(trim(t.subject_code)) AS key
        FROM t_assignment t JOIN student_class c ON upper(trim(t.branch_id)) = upper(trim(c.branch_id)) AND t.sem_number = c.sem_number
        JOIN student_details d ON upper(trim(d.adm_no)) = upper(trim(c.adm_no))""")
    members = pairs[pairs.key.isin(had | touched)].merge(marks, on="key")
    columns = {"missing_assignment": "assignment_marks", "missing_attendance": "attendance_marks",
               "missing_series_one": "series_one", "missing_series_two": "series_two"}
    members["post"] = members.key.map(last)
    groups = members.groupby("t_id")
    assert groups.size().to_dict() == found.n_students.to_dict()
    for name, column in columns.items():
        assert members[column].isna().groupby(members.t_id).sum().to_dict() == found[name].to_dict()
    complete = members[list(columns.values())].notna().all(axis=1)
    assert complete.groupby(members.t_id).sum().to_dict() == found.n_complete.to_dict()
    want = groups.post.max().dt.tz_localize(None)
    assert want.dropna().to_dict() == found.last_post_at.dropna().to_dict()
