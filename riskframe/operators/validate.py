"""Validation of incoming applications and reviewers' decisions.

Applications arrive with all ten fields as text.  Each is parsed as stored,
never trimmed: the two ratios as exact decimal(38,18) values, the eight counts
as 32-bit ints (Unicode decimal digits count).  Ranges are not checked, so a
negative age passes.  ``errors`` lists the failing fields in feature order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import ascii_digits, strict_decimal, strict_int
from riskframe.functions.once import with_fields_once
from riskframe.schema import FEATURES, RATIO_FEATURES

APPLICATION_KEYS = ["submission_id", "application_id", "submitted_at"]


def parse_application_fields(df: DataFrame) -> DataFrame:
    """Add ``accepted``, ``errors`` and the parsed fields; raw texts kept as
    ``<name>_text``."""
    texts = df.select(*[c for c in df.columns if c not in FEATURES],
                      *[F.col(f).alias(f"{f}_text") for f in FEATURES])
    ascii_texts = with_fields_once(
        texts, F.struct(*[ascii_digits(F.col(f"`{f}_text`")).alias(f"_{f}_ascii") for f in FEATURES]))
    parsed = []
    for f in FEATURES:
        raw = F.col(f"`_{f}_ascii`")
        value = strict_decimal(raw, unicode_digits=False) if f in RATIO_FEATURES else strict_int(raw, unicode_digits=False)
        parsed.append(value.alias(f))
    # Each field is parsed once, also where a filter on the outcome follows.
    with_values = with_fields_once(ascii_texts, F.struct(*parsed)).select(*texts.columns, *FEATURES)
    errors = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES]))
    return with_values.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)


def distinct_submissions(apps: DataFrame) -> DataFrame:
    """One row per submission_id: a redelivered copy is the same submission.

    Rows sharing a submission_id are identical copies, so a distinct over the
    whole row keeps one of each; it runs as a hash aggregation, combined
    map-side before the shuffle.
    """
    return apps.distinct()


def validate_applications(apps: DataFrame) -> DataFrame:
    """Typed, validated submissions: keys, ``accepted``, ``errors``, parsed
    fields and the raw texts (``<name>_text``)."""
    return parse_application_fields(distinct_submissions(apps))


def validation_report(validated: DataFrame) -> DataFrame:
    """The reported columns of validated submissions."""
    return validated.select(*APPLICATION_KEYS, "accepted", "errors", *FEATURES)


def accepted_submissions(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("accepted"))


def rejected_submissions(validated: DataFrame) -> DataFrame:
    """Rejected submissions with their errors and the texts as submitted."""
    return validated.where(~F.col("accepted")).select(
        *APPLICATION_KEYS, "errors", *[f"{f}_text" for f in FEATURES])


def validate_decisions(reviews: DataFrame) -> DataFrame:
    """A decision needs its comment field; an empty or blank comment is accepted
    as it is."""
    accepted = F.col("comments").isNotNull()
    return reviews.select(
        "review_id", "application_id",
        accepted.alias("accepted"),
        F.when(~accepted, F.lit("comments required")).alias("error"),
    )


def accepted_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("comments").isNotNull())


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("comments").isNull()).withColumn("reason", F.lit("comments required"))
