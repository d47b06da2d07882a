"""How strictly professors mark, once the ability of their students is taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.operators.matching import linked_groups
from gradebook.sources.sinks import checkpointed

# The remaining error, as a share of the one at the start, at which the levels count as found.
PRECISION = 1e-10
# A direction that changes the result less than so much, for its length, shifts a whole group alike.
_FLAT = 1e-12


def _levels(matrix: DataFrame, wanted: DataFrame) -> DataFrame:
    """``p_id`` and ``g`` with matrix * g = wanted, by conjugate gradients.

    ``matrix`` has a row (``p_id``, ``other``, ``weight``) per entry and ``wanted`` has ``p_id``,
    ``n_marks`` (the scale of its row) and ``r``. Each step is one join with the matrix, whose
    result is stored; only three sums go through Spark's driver.
    """
    scaled = F.col("r") / F.col("n_marks")
    state = wanted.select("p_id", "n_marks", F.lit(0.0).alias("g"), "r", scaled.alias("d"))
    error = first = wanted.agg(F.sum(F.col("r") * scaled)).first()[0] or 0.0
    while error > first * PRECISION**2 and error > 1e-20:
        moved = matrix.join(state.select(F.col("p_id").alias("other"), F.col("d").alias("by")), "other")
        moved = moved.groupBy("p_id").agg(F.sum(F.col("weight") * F.col("by")).alias("q"))
        step = checkpointed(state.join(moved, "p_id"))
        change, length = step.agg(F.sum(F.col("d") * F.col("q")), F.sum(F.col("d") * F.col("d") * F.col("n_marks"))).first()
        if change <= _FLAT * length:
            return step.select("p_id", "g")
        size = F.lit(error / change)
        r = F.col("r") - size * F.col("q")
        left = step.agg(F.sum(r * r / F.col("n_marks"))).first()[0]
        state = step.select(
            "p_id", "n_marks", (F.col("g") + size * F.col("d")).alias("g"), r.alias("r"),
            (r / F.col("n_marks") + F.lit(left / error) * F.col("d")).alias("d"),
        )
        error = left
    return state.select("p_id", "g")


def marking_severity(scores: DataFrame) -> DataFrame:
    """Each professor's mean mark, and the mean they would give if all had the same students.

    Every student gets a level and every professor a leniency so that their sums come
    closest to the marks (least squares). A mark counts once per professor. Professors are
    compared within groups that are linked by common students, directly or through others.

    Students' levels follow from the professors' leniency, so only the latter is solved for.
    What ties two professors is summed over their common students first: a student has few
    professors, and the sums are as few as the pairs of colleagues.
    """
    marks = (
        scores.where("p_id IS NOT NULL AND total_mark IS NOT NULL")
        .groupBy("p_id", code("adm_no").alias("adm"), code("subject_code").alias("subject")).agg(F.max("total_mark").alias("mark"))
    )
    taught = marks.groupBy("adm", "p_id").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("total"))
    students = checkpointed(taught.groupBy("adm").agg(
        F.sum("n").alias("n_all"), F.sum("total").alias("total_all"), F.collect_list(F.struct("p_id", "n", "total")).alias("by")
    ))
    one = students.select("n_all", "total_all", "by", F.inline("by"))
    professors = checkpointed(one.groupBy("p_id").agg(
        F.sum("n").alias("n_marks"), F.sum("total").alias("total"),
        F.sum(F.col("total") - F.col("n") * F.col("total_all") / F.col("n_all")).alias("r"),
    ))
    pairs = one.select("p_id", "n", "n_all", F.explode("by").alias("o")).groupBy("p_id", F.col("o.p_id").alias("other"))
    shared = checkpointed(pairs.agg(F.sum(F.col("n") * F.col("o.n") / F.col("n_all")).alias("shared")))
    own = professors.select("p_id", F.col("p_id").alias("other"), F.col("n_marks").cast("double").alias("weight"))
    matrix = checkpointed(
        shared.select("p_id", "other", (-F.col("shared")).alias("weight")).unionByName(own)
        .groupBy("p_id", "other").agg(F.sum("weight").alias("weight"))
    )
    groups = linked_groups(shared.select(F.col("p_id").alias("a"), F.col("other").alias("b")))
    solved = checkpointed(
        professors.join(_levels(matrix, professors), "p_id")
        .join(groups.withColumnRenamed("id", "p_id"), "p_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "p_id"))
    )
    # The mean level of a group's students is what its professors' leniency leaves of its marks.
    level = solved.groupBy("group_id").agg(
        (F.sum(F.col("total") - F.col("n_marks") * F.col("g")) / F.sum("n_marks")).alias("level")
    )
    return solved.join(level, "group_id").select(
        "p_id", "group_id", "n_marks", (F.col("total") / F.col("n_marks")).alias("mean_mark"),
        (F.col("g") + F.col("level")).alias("fair_mean"),
    )
