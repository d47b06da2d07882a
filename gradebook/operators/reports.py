"""Class reports: every class's figures in one job.

All reports group the output of :func:`membership.class_scores` by ``t_id``
(or by subject, cohort or professor). Counts and means are plain
aggregations, which Spark combines map-side before the shuffle, so a very
large class costs no more than a small one. Reports that list students use a
window limit (top performers) or :func:`ranking.rank_rows` (weak students)
rather than collecting a class into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.functions.marks import passed, percentage, total_flag
from gradebook.operators import membership
from gradebook.operators.ranking import rank_rows
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.tables import Database


BY_CLASS = ("t_id",)


def for_grouping(scores: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Scores ready to group by ``by``: one row per group and mark row.

    Per class (``t_id`` in ``by``) every member row counts. For a coarser
    grouping, marks shared by repeated assignments of one class would count
    once per assignment, so rows are first made distinct on the group, the
    student and the normalised subject.
    """
    if "t_id" in by:
        return scores
    keyed = scores.withColumn("_subject", code("subject_code"))
    return keyed.dropDuplicates([*by, "adm_no", "_subject"]).drop("_subject")


def _band_counts(pct: Column, scheme: Scheme, name: str) -> list[Column]:
    return [
        F.count_if((pct >= b.low) & (pct < b.high)).alias(f"{name}{b.order}")
        for b in scheme.bands
    ]


def _band_rows(scheme: Scheme, name: str, count_name: str) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(b.order).alias("band_order"),
                    F.lit(b.label).alias("band"),
                    F.col(f"{name}{b.order}").alias(count_name),
                )
                for b in scheme.bands
            ]
        )
    )


def class_size(db: Database, scores: DataFrame | None = None) -> DataFrame:
    """Members per class; every assignment appears, classes without members with 0."""
    scores = scores if scores is not None else membership.class_scores(db)
    counts = scores.groupBy("t_id").agg(F.count(F.lit(1)).alias("n_students"))
    return (
        db.t_assignment.select("t_id")
        .join(counts, "t_id", "left")
        .select("t_id", F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"))
    )


def grade_bands(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """Four rows per class with members: counts in the Weak, Average, Good and Excellent bands."""
    pct = percentage("total_mark", scheme)
    per_class = for_grouping(scores, by).groupBy(*by).agg(*_band_counts(pct, scheme, "b"))
    return per_class.select(*by, _band_rows(scheme, "b", "n_students"))


def mark_distribution(
    scores: DataFrame, close_last: bool = False, scheme: Scheme = DEFAULT,
    by: tuple[str, ...] = BY_CLASS,
) -> DataFrame:
    """Ten percentage bins per class with members, zero counts included.

    Bins are half-open ``[start, start + 10)``. As in the portal's report a
    score of exactly 100% falls in no bin unless ``close_last`` is set.
    """
    pct = percentage("total_mark", scheme)
    width = 100 // scheme.histogram_bins
    starts = [i * width for i in range(scheme.histogram_bins)]
    aggs = []
    for s in starts:
        top = (pct <= s + width) if (close_last and s == starts[-1]) else (pct < s + width)
        aggs.append(F.count_if((pct >= s) & top).alias(f"h{s}"))
    per_class = for_grouping(scores, by).groupBy(*by).agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("bin_start"),
                    F.lit(f"{s}-{s + width}%").alias("label"),
                    F.col(f"h{s}").alias("n_students"),
                )
                for s in starts
            ]
        )
    )
    return per_class.select(*by, rows)


def series_averages(scores: DataFrame, by: tuple[str, ...] = BY_CLASS) -> DataFrame:
    """Mean of each series exam per class; each mean skips its own NULLs."""
    return for_grouping(scores, by).groupBy(*by).agg(
        F.avg("series_one").alias("series_one_avg"), F.avg("series_two").alias("series_two_avg")
    )


def _pass_fail_aggs(scheme: Scheme) -> list[Column]:
    return [
        F.count_if(passed("total_mark", scheme)).alias("pass_count"),
        F.count(F.lit(1)).alias("_n"),
    ]


def pass_fail(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """Passes (total at or above the pass mark) and fails (all others, NULL included)."""
    per_class = for_grouping(scores, by).groupBy(*by).agg(*_pass_fail_aggs(scheme))
    fail = F.col("_n") - F.col("pass_count")
    return per_class.select(
        *by,
        "pass_count",
        fail.alias("fail_count"),
        (F.col("pass_count") * 100.0 / F.col("_n")).alias("pass_pct"),
        (fail * 100.0 / F.col("_n")).alias("fail_pct"),
    )


def top_performers(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """The ``top_k`` highest totals per class, NULL last and ties broken by adm_no.

    The ``row_number() <= k`` filter is planned as a window group limit, which
    keeps at most k rows per class on each map task before the shuffle.
    Toppers are the kept rows equal to the class's highest total, which is the
    first kept row's total.
    """
    order = Window.partitionBy(*by).orderBy(
        F.col("total_mark").desc_nulls_last(), F.col("adm_no").asc_nulls_last()
    )
    top = for_grouping(scores, by).select(
        *by, "adm_no", "name", "total_mark", F.row_number().over(order).alias("position")
    ).where(F.col("position") <= scheme.top_k)
    return with_topper_flag(top, by).select(
        *by, "position", "adm_no", "name", "total_mark", "is_topper"
    )


def with_topper_flag(top: DataFrame, by: tuple[str, ...] = BY_CLASS) -> DataFrame:
    """Flag rows whose total equals the group's highest total; NULL totals are never toppers.

    Meant for already limited rows (a top-k list), where the window holds at
    most k rows per group.
    """
    best = F.max("total_mark").over(Window.partitionBy(*by))
    return top.withColumn("is_topper", F.coalesce(F.col("total_mark") == best, F.lit(False)))


def weak_students(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """Members below the pass mark, highest total first; NULL totals are not listed."""
    weak = for_grouping(scores, by).where(F.col("total_mark") < scheme.pass_mark).select(
        *by, "adm_no", "name", "total_mark"
    )
    ranked = rank_rows(
        weak,
        [F.col("total_mark").desc(), F.col("adm_no").asc_nulls_last()],
        group=list(by),
    )
    return ranked.select(*by, "position", "adm_no", "name", "total_mark")


def total_flag_counts(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """Per class, how many totals the mark sheet flags perfect, low and normal."""
    flag = total_flag("total_mark", scheme)
    return for_grouping(scores, by).groupBy(*by).agg(
        F.count_if(flag == "perfect").alias("n_perfect"),
        F.count_if(flag == "low").alias("n_low"),
        F.count_if(flag == "normal").alias("n_normal"),
    )


def class_summary(
    scores: DataFrame, scheme: Scheme = DEFAULT, by: tuple[str, ...] = BY_CLASS
) -> DataFrame:
    """One summary row per class with members: size, bands, pass/fail, means, top mark."""
    pct = percentage("total_mark", scheme)
    names = ("weak", "average", "good", "excellent")
    bands = [
        F.count_if((pct >= b.low) & (pct < b.high)).alias(n)
        for n, b in zip(names, scheme.bands)
    ]
    agg = for_grouping(scores, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_students"),
        *bands,
        F.count_if(passed("total_mark", scheme)).alias("pass_count"),
        F.avg("series_one").alias("series_one_avg"),
        F.avg("series_two").alias("series_two_avg"),
        F.max("total_mark").alias("top_mark"),
    )
    return agg.select(
        *by,
        "n_students",
        *names,
        "pass_count",
        (F.col("n_students") - F.col("pass_count")).alias("fail_count"),
        "series_one_avg",
        "series_two_avg",
        "top_mark",
    )


# Reports over several classes. Marks shared by repeated assignments of one
# class must count once, so these start from the covered mark rows (a semi
# join with the distinct class keys) instead of the per-class rows.


def subject_pass_rates(db: Database, scheme: Scheme = DEFAULT) -> DataFrame:
    """Per subject, distinct members over all its classes with their pass and fail counts."""
    marks = membership.covered_marks(db)
    agg = marks.groupBy(F.col("class_subject").alias("subject_code")).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(passed("total_mark", scheme)).alias("pass_count"),
    )
    return agg.select(
        "subject_code",
        "n_students",
        "pass_count",
        (F.col("n_students") - F.col("pass_count")).alias("fail_count"),
        (F.col("pass_count") * 100.0 / F.col("n_students")).alias("pass_pct"),
    )


def subject_series_averages(db: Database) -> DataFrame:
    """Per subject, series means over the distinct members of all its classes."""
    marks = membership.covered_marks(db)
    return marks.groupBy(F.col("class_subject").alias("subject_code")).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg("series_one").alias("series_one_avg"),
        F.avg("series_two").alias("series_two_avg"),
    )


def cohort_grade_bands(db: Database, scheme: Scheme = DEFAULT) -> DataFrame:
    """Band counts per branch and semester, each student's mark in a subject once."""
    marks = membership.covered_marks(db)
    pct = percentage("total_mark", scheme)
    per_cohort = marks.groupBy(
        F.col("class_branch").alias("branch_id"), "sem_number"
    ).agg(*_band_counts(pct, scheme, "b"))
    return per_cohort.select("branch_id", "sem_number", _band_rows(scheme, "b", "n_marks"))


def professor_pass_rates(db: Database, scheme: Scheme = DEFAULT) -> DataFrame:
    """Per professor, each member mark of their classes once, with pass and fail counts."""
    taught = (
        membership.classes(db)
        .where(F.col("p_id").isNotNull())
        .select("p_id", *membership.CLASS_KEY)
        .distinct()
    )
    marks = membership.student_marks(db).join(taught, list(membership.CLASS_KEY))
    agg = marks.groupBy("p_id").agg(
        F.count(F.lit(1)).alias("n_marks"),
        F.count_if(passed("total_mark", scheme)).alias("pass_count"),
    )
    return agg.select(
        "p_id",
        "n_marks",
        "pass_count",
        (F.col("n_marks") - F.col("pass_count")).alias("fail_count"),
        (F.col("pass_count") * 100.0 / F.col("n_marks")).alias("pass_pct"),
    )


def shared_class_groups(db: Database) -> DataFrame:
    """Groups of two or more assignments teaching the same subject, branch and semester."""
    key = list(membership.CLASS_KEY)
    groups = (
        membership.classes(db)
        .where(
            F.col("class_subject").isNotNull()
            & F.col("class_branch").isNotNull()
            & F.col("sem_number").isNotNull()
        )
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("t_id")).alias("t_ids"))
        .where(F.size("t_ids") >= 2)
    )
    members = membership.student_marks(db).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_members")
    )
    return groups.join(members, key, "left").select(
        F.col("class_subject").alias("subject_code"),
        F.col("class_branch").alias("branch_id"),
        "sem_number",
        "t_ids",
        F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
    )
