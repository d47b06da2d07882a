"""Marking severity against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from gradebook.operators import severity
from gradebook.plans import reports


def _expected(rows) -> dict:
    marks = {}
    for r in rows:
        if r["p_id"] is not None and r["total_mark"] is not None:
            marks[r["p_id"], r["adm_no"].strip().upper(), r["subject_code"].strip().upper()] = r["total_mark"]
    professors, students = sorted({k[0] for k in marks}), sorted({k[1] for k in marks})
    group = {x: x for x in professors}
    by_student = {}
    for p, a, _ in marks:
        by_student.setdefault(a, set()).add(p)
    changed = True
    while changed:
        changed = False
        for ps in by_student.values():
            low = min(group[p] for p in ps)
            changed |= any(group[p] != low for p in ps)
            group.update(dict.fromkeys(ps, low))
    out = {}
    for g in set(group.values()):
        keys = [k for k in marks if group[k[0]] == g]
        ps, ss = sorted({k[0] for k in keys}), sorted({k[1] for k in keys})
        at_p, at_s = {p: i for i, p in enumerate(ps)}, {s: len(ps) + i for i, s in enumerate(ss)}
        normal, right = np.zeros((len(ps) + len(ss),) * 2), np.zeros(len(ps) + len(ss))
        for k in keys:
            i, j = at_p[k[0]], at_s[k[1]]
            normal[i, i] += 1
            normal[j, j] += 1
            normal[i, j] += 1
            normal[j, i] += 1
            right[[i, j]] += marks[k]
        x = np.linalg.lstsq(normal, right, rcond=1e-10)[0]
        level = np.mean([x[at_s[k[1]]] for k in keys])
        for p in ps:
            own = [marks[k] for k in keys if k[0] == p]
            out[p] = (g, len(own), np.mean(own), x[at_p[p]] + level)
    return out


def _compare(scores):
    want = _expected(scores.collect())
    got = {r["p_id"]: tuple(r)[1:] for r in severity.marking_severity(scores).collect()}
    assert got.keys() == want.keys()
    for p, row in want.items():
        assert got[p][:2] == row[:2] and got[p][2:] == pytest.approx(row[2:], abs=1e-7)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_fair_means(spark, request, folder):
    _compare(reports.class_scores(spark, request.getfixturevalue(folder)))


def test_strict_professor_of_good_students(spark):
    # Made-up marks: 2 is five points stricter than 1, but has the better students; 9 shares none.
    rows = [(1, "a", "X", 30.0), (1, "b", "X", 20.0), (2, "a", "Y", 25.0), (2, "c", "Y", 33.0), (9, "z", "X", 12.0),
            (9, "z ", "x", 12.0), (None, "a", "Z", 1.0), (1, "q", "X", None)]
    scores = spark.createDataFrame(rows, "p_id long, adm_no string, subject_code string, total_mark double")
    _compare(scores)
    fair = {r["p_id"]: r["fair_mean"] for r in severity.marking_severity(scores).collect()}
    assert fair[1] - fair[2] == pytest.approx(5) and fair[9] == 12
    assert severity.marking_severity(scores.limit(0)).count() == 0
