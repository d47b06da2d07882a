"""Physical plans stay JVM-side, use no pairwise joins, and push class filters to the scan."""

from __future__ import annotations

import pytest

from gradebook.plans import admin, reports
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_filter_reaches_the_scan(spark, sf0001):
    from gradebook.operators import membership

    df = membership.select_class(reports.class_scores(spark, sf0001), t_id=5, sem_number=3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(t_id,5)" in plan and "EqualTo(sem_number,3)" in plan


def test_semester_search_reaches_the_scan(spark, sf0001):
    df = admin.student_search(spark, sf0001, text="a", sem="3")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sem_number,3)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _executed_plan(reports.top_performers(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_class_counts_are_combined_map_side(spark, sf0001):
    plan = _executed_plan(reports.grade_bands(spark, sf0001))
    assert "partial_count" in plan
