"""Invariants between reports and after changes, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradebook.operators import membership, reports
from gradebook.sources.tables import read_tables


def test_report_counts_add_up(spark, sf001):
    db = read_tables(spark, sf001)
    scores = membership.class_scores(db)
    size = reports.class_size(db, scores).where("n_students > 0")
    pf = reports.pass_fail(scores)
    bands = reports.grade_bands(scores).groupBy("t_id").agg(F.sum("n_students").alias("banded"))
    hist = reports.mark_distribution(scores).groupBy("t_id").agg(
        F.sum("n_students").alias("binned"))
    closed = reports.mark_distribution(scores, close_last=True).groupBy("t_id").agg(
        F.sum("n_students").alias("closed"))
    weak = reports.weak_students(scores).groupBy("t_id").agg(F.count("*").alias("n_weak"))
    facts = scores.groupBy("t_id").agg(
        F.count_if((F.col("percentage") >= 0) & (F.col("percentage") < 101)).alias("in_range"),
        F.count_if(F.col("percentage") == 100).alias("perfect"),
        F.count_if(F.col("total_mark").isNull()).alias("null_totals"),
    )
    rows = (
        size.join(pf, "t_id").join(bands, "t_id").join(hist, "t_id").join(closed, "t_id")
        .join(facts, "t_id").join(weak, "t_id", "left").fillna(0, ["n_weak"]).collect()
    )
    assert len(rows) == size.count() > 0
    for r in rows:
        assert r["pass_count"] + r["fail_count"] == r["n_students"]
        assert r["banded"] == r["in_range"]
        assert r["closed"] - r["binned"] == r["perfect"]
        assert r["fail_count"] - r["n_weak"] == r["null_totals"]


def test_display_name_matches_dashboard(spark, sf001):
    from gradebook.operators import directories

    db = read_tables(spark, sf001)
    names = directories.professor_display_name(db)
    dash = directories.professor_dashboard(db).select("p_id", "display_name")
    assert names.exceptAll(dash).count() == 0 and dash.exceptAll(names).count() == 0
