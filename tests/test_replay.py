"""Replay applies posts in day order: a late-arriving post of an earlier day loses to
a later day's post, and marks of a removed student stay removed. Rows are made up."""

from __future__ import annotations

import datetime as dt

from gradebook import schemas
from gradebook.sources import sinks
from gradebook.streaming import replay


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.ALL_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_replay_orders_by_day_then_seq(spark, scratch):
    d1 = dt.datetime(2024, 9, 1, 9)
    d2 = dt.datetime(2024, 9, 2, 9)
    d3 = dt.datetime(2024, 9, 3, 9)
    d4 = dt.datetime(2024, 9, 4, 9)
    _write(spark, scratch, "student_details", [
        ("A1", 2024, "Asha", None, "Active", None, None, None, None),
        ("B2", 2024, "Ben", None, "Active", None, None, None, None)])
    _write(spark, scratch, "student_class", [("A1", "CSE", 3, 1, None), ("B2", "CSE", 3, 2, None)])
    _write(spark, scratch, "professor", [(1, "One", "one@x.test", None, "Active", None, "h")])
    _write(spark, scratch, "subject", [("CS101", "Data")])
    _write(spark, scratch, "t_assignment", [(10, 1, "CS101", "2024-25", "CSE", 3)])
    _write(spark, scratch, "component_marks", [("A1", "CS101", 1.0, 1.0, 1.0, 1.0),
                                               ("B2", "CS101", 2.0, 2.0, 2.0, 2.0)])
    _write(spark, scratch, "total_marks", [("A1", "CS101", 4.0), ("B2", "CS101", 8.0)])
    _write(spark, scratch, "mark_edits", [
        (20, d1, "A1", "CS101", "9", "", "", "", None),  # posted on day 1, arrived late
        (10, d2, "A1", "CS101", "5", "5", "", "", None),
        (30, d4, "B2", "CS101", "10", "5", "10", "10", None),  # after B2's removal
    ])
    _write(spark, scratch, "roster_changes", [
        (11, d2, "edit", "A1", "2024", "Asha R", None, None, None, None, None, None, "CSE", "3",
         None, None)])
    _write(spark, scratch, "staff_changes", [
        (12, d1, "edit", "1", "One Renamed", "one@x.test", None, None, "Active", None)])
    _write(spark, scratch, "course_changes", [
        (13, d1, "subject", "PH101", "Physics", None, None, None, None)])
    _write(spark, scratch, "removals", [(25, d3, "student", "B2")])

    out = replay.replay_change_history(spark, scratch, target=f"{scratch}/out")
    assert out.where("day = 'final'").count() == 7
    final = sinks.latest_run(spark, f"{scratch}/out")
    marks = {r["adm_no"]: r for r in spark.read.parquet(
        f"{final}/final/component_marks.parquet").collect()}
    totals = {r["adm_no"]: r["total_mark"] for r in spark.read.parquet(
        f"{final}/final/total_marks.parquet").collect()}
    assert set(marks) == {"A1"} and set(totals) == {"A1"}
    a = marks["A1"]
    assert (a["assignment_marks"], a["attendance_marks"], a["series_one"]) == (5.0, 5.0, None)
    assert totals["A1"] == 10.0
    names = {r["adm_no"]: r["name"] for r in spark.read.parquet(
        f"{final}/final/student_details.parquet").collect()}
    assert names == {"A1": "Asha R"}
    profs = [r["name"] for r in spark.read.parquet(f"{final}/final/professor.parquet").collect()]
    assert profs == ["One Renamed"]
    subjects = sorted(r["subject_code"] for r in spark.read.parquet(
        f"{final}/final/subject.parquet").collect())
    assert subjects == ["CS101", "PH101"]


def _roster(seq, ts, action, adm, name, branch="CSE", sem="3"):
    return (seq, ts, action, adm, "2024", name, None, None, None, None, None, None, branch, sem,
            None, None)
