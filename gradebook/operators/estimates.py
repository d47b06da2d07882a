"""Approximate summaries with stated error bounds, for very large classes and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.operators import validation

# percentile_approx keeps a sketch whose rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
REACH_RSD = 0.01


def approx_class_quantiles(scores: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile total per class, with rank error at most n / accuracy.

    Each class keeps a mergeable quantile sketch, combined map-side, so a
    class of any size costs one pass and no sort.
    """
    q = scores.where(F.col("total_mark").isNotNull()).groupBy("t_id").agg(
        F.count(F.lit(1)).alias("n_totals"),
        F.percentile_approx("total_mark", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "t_id", "n_totals", F.col("_q")[0].alias("median_total"), F.col("_q")[1].alias("p90_total")
    )


def subject_reach_estimate(component_marks: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct students with marks per subject, from a HyperLogLog++ sketch."""
    marks = component_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("subject_code")
    ).where(F.col("subject_code").isNotNull())
    return marks.groupBy("subject_code").agg(
        F.greatest(F.approx_count_distinct("adm", rsd), F.lit(1)).cast("long").alias("est_students")
    )


def frequent_edit_targets(edits: DataFrame, min_count: int = 10) -> DataFrame:
    """Mark rows edited at least ``min_count`` times (distinct seqs), with their counts.

    Counts are exact: the per-key count is combined map-side, so the shuffle
    carries one partial count per key and task rather than every post.
    """
    posts = validation.one_per_seq(edits, ["seq", "adm_no", "sub_code"]).select(
        code("adm_no").alias("adm_no"), code("sub_code").alias("sub_code")
    ).where(F.col("adm_no").isNotNull() & F.col("sub_code").isNotNull())
    return (
        posts.groupBy("adm_no", "sub_code")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .where(F.col("est_count") >= min_count)
    )
