"""Marks that a later save wiped: every mark-entry post overwrites all four marks of its row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code
from gradebook.operators import validation
from gradebook.scheme import DEFAULT, Scheme


def lost_marks(component_marks: DataFrame, edits: DataFrame, scheme: Scheme = DEFAULT) -> DataFrame:
    """Each mark that is blank after all posts though it had a value, and the post that wiped it.

    Besides the columns of the report, ``final_marks`` holds the row's four marks after
    all posts. The last value and the last state of a mark are aggregated per mark row, so a
    row posted any number of times is no burden. The wiping post is the first one after
    the last with a value; it is looked up for the lost marks alone.
    """
    posts = validation.mark_posts(edits, scheme, dedupe=False).where(F.col("accepted"))
    new = {c: F.col(f"new_{c}") for c in scheme.mark_columns}
    had = {c: F.when(value.isNotNull(), F.struct("seq", value.alias("value"))) for c, value in new.items()}
    history = posts.groupBy("adm", "subject").agg(
        F.max(F.struct("seq", *(value.alias(c) for c, value in new.items()))).alias("final_marks"),
        *(F.max(value).alias(f"had_{c}") for c, value in had.items()),
    )
    stored = component_marks.select(
        code("adm_no").alias("adm"), code("subject_code").alias("subject"), "adm_no", "subject_code", *scheme.mark_columns
    )
    fields = F.inline(F.array(*(
        F.struct(
            F.lit(c).alias("field"), F.col(f"final_marks.{c}").alias("final"),
            F.coalesce(F.col(f"had_{c}.value"), F.col(c)).alias("last_value"), F.col(f"had_{c}.seq").alias("value_seq"),
        )
        for c in scheme.mark_columns
    )))
    lost = stored.join(history, ["adm", "subject"]).select("adm", "subject", "adm_no", "subject_code", "final_marks", fields)
    lost = lost.where("final IS NULL AND last_value IS NOT NULL").drop("final")
    later = F.col("value_seq").isNull() | (F.col("seq") > F.col("value_seq"))
    keys = ["adm", "subject", "adm_no", "subject_code", "field"]
    wiped = lost.join(posts.select("adm", "subject", "seq", "submitted_at"), ["adm", "subject"]).where(later)
    return wiped.groupBy(*keys).agg(
        F.first("last_value").alias("last_value"), F.first("value_seq").alias("value_seq"),
        F.min(F.struct("seq", "submitted_at")).alias("_erased"), F.first("final_marks").alias("final_marks"),
    ).select(
        "adm_no", "subject_code", "field", "last_value", "value_seq", F.col("_erased.seq").alias("erased_seq"),
        F.col("_erased.submitted_at").alias("erased_at"), "final_marks",
    )


def repair_posts(lost: DataFrame, scheme: Scheme = DEFAULT) -> DataFrame:
    """One mark-entry post per affected row, as text: its final marks with the lost ones filled in."""
    found = {c: F.max(F.when(F.col("field") == c, F.col("last_value"))) for c in scheme.mark_columns}
    return lost.groupBy("adm_no", F.col("subject_code").alias("sub_code")).agg(*(
        F.coalesce(F.first(f"final_marks.{c}"), value).cast("string").alias(c) for c, value in found.items()
    ))
