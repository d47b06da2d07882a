"""Exam slots: subjects that share a student never share a slot.

Which subjects conflict is found on the cluster: students are reduced to their distinct
sets of subjects, one for nearly every branch and semester, and only these are turned into
pairs. What remains is a graph of the subjects on offer, whose number does not grow with
the students; it is coloured in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.operators import membership
from gradebook.sources.sinks import checkpointed
from gradebook.sources.tables import Database


def slots(conflicts: dict[str, set[str]]) -> dict[str, int]:
    """A slot from 1 for each subject; none is shared by subjects in conflict.

    Subjects with the fewest conflicts among those left are set aside first and placed
    last, each in the first free slot. That needs at most one slot more than the largest
    number of conflicts that every member of some group has within the group.
    """
    left = {subject: len(others) for subject, others in conflicts.items()}
    aside = []
    while left:
        subject = min(left, key=lambda s: (left[s], s))
        del left[subject]
        aside.append(subject)
        for other in conflicts[subject] & left.keys():
            left[other] -= 1
    placed: dict[str, int] = {}
    for subject in reversed(aside):
        taken = {placed[other] for other in conflicts[subject] if other in placed}
        placed[subject] = next(slot for slot in range(1, len(taken) + 2) if slot not in taken)
    return placed


def exam_slots(db: Database) -> DataFrame:
    """``subject_code``, ``slot`` and ``n_students`` for every subject with a student."""
    sets = checkpointed(
        membership.covered_marks(db)
        .groupBy("adm").agg(F.array_sort(F.collect_set("class_subject")).alias("subjects"))
        .groupBy("subjects").agg(F.count(F.lit(1)).alias("n"))
    )
    each = sets.select(F.explode("subjects").alias("subject_code"), "subjects", "n")
    students = each.groupBy("subject_code").agg(F.sum("n").alias("n_students"))
    pairs = each.select("subject_code", F.explode("subjects").alias("other")).distinct()
    # One row per pair of subjects on offer.
    conflicts: dict[str, set[str]] = {}
    for subject, other in pairs.toLocalIterator():
        conflicts.setdefault(subject, set()).update({other} - {subject})
    placed = sets.sparkSession.createDataFrame(sorted(slots(conflicts).items()), "subject_code string, slot int")
    return placed.join(students, "subject_code").select("subject_code", "slot", "n_students")
