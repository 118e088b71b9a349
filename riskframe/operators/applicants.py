"""What to tell, and what to look for, about single applicants.

``decline_reasons`` explains a refusal: the features that raised an application's
risk above that of an average borrower.  ``resubmission_changes`` finds applications
that were sent again with other answers, and whether that changed their classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import global_position
from riskframe.schema import FEATURES


def decline_reasons(flagged: DataFrame, coefficients: dict[str, float], means: dict[str, float],
                    top: int = 4) -> DataFrame:
    """The ``top`` features that raised each flagged submission's risk most.

    A feature's effect is its regression coefficient times the difference between
    the submitted value and the feature's mean over the training borrowers.  Only
    effects above 0 count, ties go by feature order.  One row per submission and rank.
    """

    def effect(place: int, feature: str) -> Column:
        value = F.col(feature).cast("double")
        return F.struct(
            (F.lit(-coefficients[feature]) * (value - F.lit(means[feature]))).alias("relief"),
            F.lit(place).alias("place"), F.lit(feature).alias("feature"), value.alias("value"))

    effects = F.filter(F.array(*[effect(i, f) for i, f in enumerate(FEATURES)]), lambda e: e["relief"] < 0)
    return flagged.select(
        "submission_id", "application_id", F.posexplode(F.slice(F.array_sort(effects), 1, top)).alias("pos", "e"),
    ).select("submission_id", "application_id", (F.col("pos") + 1).alias("rank"), "e.feature", "e.value",
             (-F.col("e.relief")).alias("effect"))


def resubmission_changes(scored: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Submissions whose parsed answers differ from their application's one before.

    ``scored`` holds accepted submissions with their parsed fields and both classes.
    They are ordered by ``submitted_at``, ties by ``submission_id``.  An application
    can hold a large share of all submissions, so rows are not gathered by
    application: all are numbered in order and compared in blocks of
    ``block_rows``, each of which also gets the last row of the block before it.
    """
    answers = F.struct("submission_id", "application_id", "lr", "rf", *FEATURES)
    numbered = global_position(
        scored.select("application_id", "submitted_at", "submission_id", answers.alias("now")),
        ["application_id", "submitted_at", "submission_id"])
    own, following = F.floor(F.col("seq") / block_rows), F.floor((F.col("seq") + 1) / block_rows)
    before = F.lag("now").over(Window.partitionBy("block").orderBy("seq"))
    pairs = (
        numbered.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, following))))
        .withColumn("before", before)
        .where((F.col("block") == F.col("own")) & (F.col("before.application_id") == F.col("application_id")))
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"now.{f}") != F.col(f"before.{f}"), F.lit(f)) for f in FEATURES]))
    return pairs.select(
        "submission_id", "application_id", F.col("before.submission_id").alias("previous_submission_id"),
        changed.alias("changed"),
        F.col("before.lr").alias("lr_before"), F.col("now.lr").alias("lr_after"),
        F.col("before.rf").alias("rf_before"), F.col("now.rf").alias("rf_after"),
    ).where(F.size("changed") > 0)
