"""Early warning: the chance that a student fails a subject, before the second series exam.

A logistic regression over the marks known by then (assignment, attendance,
series one) is trained with Spark ML, which fits the model with distributed
gradient steps over the partitions. A missing mark is both imputed as 0 and
flagged, so the model can learn that "no mark yet" differs from "zero".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.codes import code, strip
from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.sinks import checkpointed

FEATURES = ("assignment_marks", "attendance_marks", "series_one")


def labelled_marks(
    component_marks: DataFrame, total_marks: DataFrame, scheme: Scheme = DEFAULT
) -> DataFrame:
    """Mark rows with their totals and the label: fail = total below the pass mark or NULL."""
    cm = component_marks.select(
        "adm_no", "subject_code", code("adm_no").alias("_adm"),
        code("subject_code").alias("_subject"), *FEATURES,
    )
    tm = total_marks.select(
        code("adm_no").alias("_adm"), code("subject_code").alias("_subject"), "total_mark"
    )
    fail = F.coalesce(F.col("total_mark") < scheme.pass_mark, F.lit(True))
    return cm.join(tm, ["_adm", "_subject"]).withColumn("label", fail.cast("double"))


def feature_columns(df: DataFrame) -> DataFrame:
    """Each feature as its value (0 when missing) and a missing-value flag."""
    cols: list[Column] = []
    for c in FEATURES:
        cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
    return df.select("*", *cols)


def held_out(df: DataFrame) -> Column:
    """The evaluation rows: trimmed adm_no ends in '0'."""
    return strip("adm_no").endswith("0")


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(feature_columns(rows))
        return scored.withColumn(
            "fail_probability", vector_to_array("probability")[1]
        )

    def save(self, path: str) -> None:
        self.model.write().save(path)

    @staticmethod
    def load(path: str) -> "RiskModel":
        return RiskModel(PipelineModel.load(path))


def train_risk_model(training: DataFrame) -> RiskModel:
    """Fit the logistic regression on labelled mark rows."""
    inputs = [f"f_{c}" for c in FEATURES] + [f"m_{c}" for c in FEATURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
        ]
    )
    return RiskModel(pipeline.fit(feature_columns(training)))


def at_risk_prediction(
    component_marks: DataFrame, total_marks: DataFrame, scheme: Scheme = DEFAULT
) -> tuple[RiskModel, DataFrame]:
    """Train on rows whose adm_no does not end in '0' and score those that do."""
    # Stored, so that marks and totals are joined once for training and scoring.
    rows = checkpointed(labelled_marks(component_marks, total_marks, scheme).select("adm_no", "subject_code", *FEATURES, "label"))
    model = train_risk_model(rows.where(~held_out(rows)))
    scored = model.score(rows.where(held_out(rows)))
    return model, scored.select("adm_no", "subject_code", "fail_probability")
