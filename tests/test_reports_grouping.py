"""Reports over a coarser grouping than the class count each shared mark once."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradebook.operators import membership, reports
from gradebook.sources.tables import read_tables


def test_pass_fail_by_subject_matches_subject_pass_rates(spark, sf001):
    db = read_tables(spark, sf001)
    scores = membership.class_scores(db).withColumn("subject", F.upper(F.trim("subject_code")))
    by_subject = reports.pass_fail(scores, by=("subject",)).select(
        F.col("subject").alias("subject_code"), "pass_count", "fail_count"
    )
    want = reports.subject_pass_rates(db).select("subject_code", "pass_count", "fail_count")
    assert by_subject.exceptAll(want).count() == 0 and want.exceptAll(by_subject).count() == 0


def test_search_can_match_missing_fields_as_none(spark, sf001):
    from gradebook.operators import directories, search

    directory = directories.student_directory(read_tables(spark, sf001))
    plain = search.search_students(directory, text="none").count()
    quirk = search.search_students(directory, text="none", null_token="None").count()
    missing_reg = directory.where(F.col("reg_number").isNull()).count()
    assert quirk >= missing_reg and quirk >= plain
