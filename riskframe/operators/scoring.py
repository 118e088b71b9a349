"""Scoring of validated applications with both models.

Validation, packing and both models run as one projection over each partition
of the input: no join, no shuffle beyond the de-duplication of redelivered
submissions.  Nothing is imputed at scoring time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.models import score_both
from riskframe.operators.validate import accepted_submissions
from riskframe.schema import FEATURES

SCORED_COLUMNS = ["submission_id", "application_id", "submitted_at", "inputs", "lr", "rf",
                  "lr_probability", "rf_probability"]


def class_text(prediction_col: str):
    """The reference text form of a class: '1.0' or '0.0'."""
    return F.when(F.col(prediction_col) == 1.0, F.lit("1.0")).otherwise(F.lit("0.0"))


def score_fields(validated: DataFrame, logistic: PipelineModel, forest: PipelineModel) -> DataFrame:
    """Accepted submissions with their parsed fields, both classes as text and both probabilities."""
    accepted = accepted_submissions(validated).select("submission_id", "application_id", "submitted_at", *FEATURES)
    return score_both(logistic, forest, accepted).select(
        *accepted.columns, class_text("lr_prediction").alias("lr"), class_text("rf_prediction").alias("rf"),
        "lr_probability", "rf_probability")


def score_validated(validated: DataFrame, logistic: PipelineModel, forest: PipelineModel) -> DataFrame:
    """Score accepted submissions of ``validate_applications`` output.

    Returns the inputs as submitted, both classes as '0.0'/'1.0' and both
    distress probabilities.
    """
    accepted = accepted_submissions(validated).select(
        "submission_id", "application_id", "submitted_at",
        F.array(*[F.col(f"`{f}_text`") for f in FEATURES]).alias("inputs"),
        *FEATURES,
    )
    scored = score_both(logistic, forest, accepted)
    return scored.select(
        "submission_id", "application_id", "submitted_at", "inputs",
        class_text("lr_prediction").alias("lr"),
        class_text("rf_prediction").alias("rf"),
        "lr_probability", "rf_probability",
    )
