"""Report jobs: read a snapshot folder and return one report for every class.

Each function takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradebook.operators import membership, moderation, reports, results, severity, sheets, timetable
from gradebook.sources.tables import read_tables


def class_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every class joined with its members' marks and stored totals."""
    return membership.class_scores(read_tables(spark, source))


def grade_bands(spark: SparkSession, source: str) -> DataFrame:
    """Members per grade band for every class with members."""
    return reports.grade_bands(class_scores(spark, source))


def class_size(spark: SparkSession, source: str) -> DataFrame:
    """Members of every class, 0 for empty ones."""
    return reports.class_size(read_tables(spark, source))


def mark_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Ten-bin percentage histogram per class; 100% falls in no bin."""
    return reports.mark_distribution(class_scores(spark, source))


def mark_distribution_closed(spark: SparkSession, source: str) -> DataFrame:
    """Ten-bin percentage histogram per class with the last bin closed at 100%."""
    return reports.mark_distribution(class_scores(spark, source), close_last=True)


def series_averages(spark: SparkSession, source: str) -> DataFrame:
    """Average series-one and series-two marks per class."""
    return reports.series_averages(class_scores(spark, source))


def pass_fail(spark: SparkSession, source: str) -> DataFrame:
    """Pass and fail counts and shares per class."""
    return reports.pass_fail(class_scores(spark, source))


def top_performers(spark: SparkSession, source: str) -> DataFrame:
    """The five highest totals per class with topper flags."""
    return reports.top_performers(class_scores(spark, source))


def weak_students(spark: SparkSession, source: str) -> DataFrame:
    """Members below the pass mark per class, highest first."""
    return reports.weak_students(class_scores(spark, source))


def total_flag_counts(spark: SparkSession, source: str) -> DataFrame:
    """Perfect, low and normal totals per class."""
    return reports.total_flag_counts(class_scores(spark, source))


def class_summary(spark: SparkSession, source: str) -> DataFrame:
    """One summary row per class: size, bands, pass/fail, series means and top mark."""
    return reports.class_summary(class_scores(spark, source))


def subject_pass_rates(spark: SparkSession, source: str) -> DataFrame:
    """Pass rates per subject, each member mark once."""
    return reports.subject_pass_rates(read_tables(spark, source))


def subject_series_averages(spark: SparkSession, source: str) -> DataFrame:
    """Series means per subject, each member mark once."""
    return reports.subject_series_averages(read_tables(spark, source))


def cohort_grade_bands(spark: SparkSession, source: str) -> DataFrame:
    """Grade bands per branch and semester, each member mark once."""
    return reports.cohort_grade_bands(read_tables(spark, source))


def professor_pass_rates(spark: SparkSession, source: str) -> DataFrame:
    """Pass rates per professor, each member mark once per professor."""
    return reports.professor_pass_rates(read_tables(spark, source))


def shared_class_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assignments that repeat a class and so share its marks."""
    return reports.shared_class_groups(read_tables(spark, source))


def mark_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Every class's mark sheet in name order."""
    return sheets.mark_sheet(class_scores(spark, source))


def single_class_sheet(
    spark: SparkSession,
    source: str,
    subject_code: str | None = None,
    p_id: int | None = None,
    sem_number: int | None = None,
    t_id: int | None = None,
) -> DataFrame:
    """The mark sheet of the class a teacher's link names; omitted parts do not filter."""
    scores = membership.select_class(
        class_scores(spark, source), subject_code, p_id, sem_number, t_id
    )
    return sheets.mark_sheet(scores)


def student_results(spark: SparkSession, source: str) -> DataFrame:
    """Every student's overall percentage, failed subjects and position in their cohort."""
    return results.student_results(read_tables(spark, source))


def series_exam_timetable(spark: SparkSession, source: str) -> DataFrame:
    """A slot for every subject's series exam, so that no student sits two at once."""
    return timetable.exam_slots(read_tables(spark, source))


def results_cube(spark: SparkSession, source: str) -> DataFrame:
    """Students and pass rates for every mix of branch, semester, subject, admission year and gender."""
    return results.results_cube(read_tables(spark, source))


def linked_failures(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of subjects that the same students fail."""
    return results.linked_failures(read_tables(spark, source).total_marks)


def transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Every student's results semester by semester, with the subjects still to be passed."""
    return results.transcripts(read_tables(spark, source))


def moderation_sample(spark: SparkSession, source: str, seed: int = 1) -> DataFrame:
    """A fair, repeatable sample of each class for an outside examiner; ``seed`` chooses which."""
    return moderation.moderation_sample(class_scores(spark, source), seed)


def marking_severity(spark: SparkSession, source: str) -> DataFrame:
    """How strictly each professor marks, given their students."""
    return severity.marking_severity(class_scores(spark, source))
