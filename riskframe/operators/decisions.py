"""Decision records and the reports over reviews, submissions and the log.

A decision record combines an accepted review with the inputs and both
classes of its application's latest accepted submission.  Its ``id`` is
derived from ``review_id`` and its time from the review, so rebuilding the
records gives the same rows and a rerun can be recognised.

Per-application reductions (latest submission, latest review) are
aggregations, not windows: partial aggregation collapses a hot application
(a monitoring application can hold a tenth of all rows) inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.times import parse_record_time, record_time_text, utc_date
from riskframe.operators.ordering import global_position
from riskframe.schema import DECISION_RECORD_COLUMNS, FEATURES
from riskframe.workspace import materialize


def stable_record_id(review_id: Column) -> Column:
    """A UUID-shaped text id that depends only on the review id."""
    h = F.sha2(F.concat(F.lit("decision-review:"), review_id.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def latest_submissions(scored: DataFrame) -> DataFrame:
    """Each application's latest scored submission by submitted_at, ties to the
    larger submission_id."""
    latest = scored.groupBy("application_id").agg(
        F.max(F.struct("submitted_at", "submission_id", "inputs", "lr", "rf")).alias("m"))
    return latest.select("application_id", "m.submission_id", "m.submitted_at", "m.inputs", "m.lr", "m.rf")


def newest_of(scored: DataFrame, applications: DataFrame) -> DataFrame:
    """The rows of ``scored`` that hold the latest submission of one of ``applications`` (application_id).

    The latest are found by their ids and times alone, and the whole rows then looked up by
    submission.  So the answers of a hot application, with many submissions, never meet in one task.
    """
    newest = (
        scored.select("application_id", "submitted_at", "submission_id")
        .join(applications, "application_id", "left_semi")
        .groupBy("application_id").agg(F.max(F.struct("submitted_at", "submission_id")).alias("m"))
        .select(F.col("application_id").alias("_application"), F.col("m.submitted_at").alias("_time"),
                F.col("m.submission_id").alias("_submission"))
    )
    return scored.join(
        newest,
        (F.col("application_id") == F.col("_application")) & F.col("submission_id").eqNullSafe(F.col("_submission"))
        & F.col("submitted_at").eqNullSafe(F.col("_time")), "left_semi")


def reviewed_submissions(reviews: DataFrame, scored: DataFrame) -> DataFrame:
    """The latest scored submission of each application with an accepted review, written as a table.

    Submissions are reduced to each application's latest before anything else
    moves, so that a hot application is one row per task.  Applications that nobody
    reviewed, usually most of them, are neither written nor moved again.
    """
    reviewed = reviews.where(F.col("comments").isNotNull()).select("application_id").distinct()
    return materialize(latest_submissions(scored).join(reviewed, "application_id", "left_semi"), "latest-submissions")


def build_decisions(reviews: DataFrame, scored: DataFrame) -> DataFrame:
    """One record per accepted review whose application has a scored submission.

    The submissions are joined as a written table: Spark can then split the join where
    many reviews name one application, which it cannot right behind an aggregation.
    ``decided_at`` falls back to the job's run time when it is null.
    """
    accepted = reviews.where(F.col("comments").isNotNull())
    matched = accepted.join(reviewed_submissions(reviews, scored), "application_id", "inner")
    decided = F.coalesce(F.col("decided_at"), F.current_timestamp())
    return matched.select(
        stable_record_id(F.col("review_id")).alias("id"),
        "review_id", "application_id", "submission_id",
        F.col("inputs").alias("recordData"),
        "rf", "lr",
        F.col("comments").alias("decision"),
        decided.alias("decided_at"),
        utc_date(decided).alias("decision_date"),
        record_time_text(decided).alias("time"),
    )


def unmatched_reviews(reviews: DataFrame, validated: DataFrame) -> DataFrame:
    """Accepted reviews whose application has no accepted submission, with the
    reason: 'unknown_application' or 'no_valid_submission'."""
    commented = reviews.where(F.col("comments").isNotNull())
    status = validated.groupBy("application_id").agg(F.max(F.col("accepted").cast("int")).alias("_ok"))
    # Written first, so that the join can be split at hot applications.
    joined = commented.join(materialize(status, "application-status"), "application_id", "left")
    return joined.where(F.col("_ok").isNull() | (F.col("_ok") == 0)).select(
        "review_id", "application_id",
        F.when(F.col("_ok").isNull(), "unknown_application").otherwise("no_valid_submission").alias("reason"),
    )


def pending_reviews(validated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Applications with an accepted submission but no review with a comment."""
    subs = validated.where(F.col("accepted")).groupBy("application_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    reviewed = reviews.where(F.col("comments").isNotNull()).select("application_id").distinct()
    return subs.join(reviewed, "application_id", "left_anti")


def latest_decision(reviews: DataFrame) -> DataFrame:
    """Each application's latest valid review (ties to the larger review_id) and
    its number of valid reviews."""
    valid = reviews.where(F.col("comments").isNotNull() & F.col("decided_at").isNotNull())
    agg = valid.groupBy("application_id").agg(
        F.max(F.struct("decided_at", "review_id", "comments")).alias("m"),
        F.count(F.lit(1)).alias("reviews"),
    )
    return agg.select("application_id", "m.review_id", "m.decided_at", "m.comments", "reviews")


def decision_counts_by_day(reviews: DataFrame) -> DataFrame:
    """Valid reviews, applications reviewed and blank comments per UTC day."""
    valid = reviews.where(F.col("comments").isNotNull() & F.col("decided_at").isNotNull())
    return valid.groupBy(utc_date(F.col("decided_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("application_id").alias("applications"),
        F.count(F.when(F.col("comments").rlike(r"^\s*$"), 1)).alias("blank_comments"),
    )


def rejection_counts_by_field(validated: DataFrame) -> DataFrame:
    """Failures per UTC day and field, with the day's rejected submissions.

    Each rejected submission is exploded into its failing fields plus one
    marker row; one aggregation counts both, and a window over the few rows of
    each day spreads the day's total.
    """
    from pyspark.sql import Window

    rejected = validated.where(~F.col("accepted")).select(
        utc_date(F.col("submitted_at")).alias("day"),
        F.explode(F.concat(F.col("errors"), F.array(F.lit(None).cast("string")))).alias("field"),
    )
    counts = rejected.groupBy("day", "field").agg(F.count(F.lit(1)).alias("failures"))
    day = Window.partitionBy("day")
    return (
        counts.withColumn("rejected_that_day", F.max(F.when(F.col("field").isNull(), F.col("failures"))).over(day))
        .where(F.col("field").isNotNull())
        .select("day", "field", "failures", "rejected_that_day")
    )


def daily_flag_rates(scored: DataFrame) -> DataFrame:
    """Scored submissions per UTC day and how many each model flags."""
    lr1 = F.col("lr") == "1.0"
    rf1 = F.col("rf") == "1.0"
    return scored.groupBy(utc_date(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(lr1, 1)).alias("lr_flagged"),
        F.count(F.when(rf1, 1)).alias("rf_flagged"),
        F.count(F.when(lr1 & rf1, 1)).alias("both_flagged"),
    )


def model_agreement(scored: DataFrame) -> DataFrame:
    """Cross-tabulation of the two models' classes."""
    return scored.groupBy("lr", "rf").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("application_id").alias("applications"),
    )


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record id: a record exported twice is one record.

    Rows sharing an id are identical copies, so a distinct over the whole row
    (a hash aggregation) keeps one of each.
    """
    return log.distinct()


def list_decisions(log: DataFrame) -> DataFrame:
    """Record summaries numbered oldest first by the instant their time text
    denotes, ties by id; ``seq`` is computed without a single-task sort."""
    records = distinct_records(log).select(
        "id", "rf", "lr", "decision", "time", parse_record_time(F.col("time")).alias("_instant"))
    numbered = global_position(records, ["_instant", "id"], "seq")
    return numbered.select("seq", "id", "rf", "lr", "decision", "time")


def decision_history(log: DataFrame) -> DataFrame:
    """Every record of the durable log, numbered oldest first by decided_at,
    then origin ('legacy' or 'review') and the legacy id or review id."""
    migrated = F.col("review_id").isNull()
    records = log.select(
        F.when(migrated, "legacy").otherwise("review").alias("origin"),
        F.when(migrated, F.col("id")).otherwise(F.col("review_id").cast("string")).alias("origin_id"),
        "id", "recordData", "rf", "lr", "decision", "decided_at",
    )
    return global_position(records, ["decided_at", "origin", "origin_id"], "seq").select("seq", *records.columns)


def lookup_decision(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Records with the requested ids (compared exactly), inputs unpacked by
    position under the feature names; an unknown id gives no row."""
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
    found = distinct_records(log).join(wanted, "id", "left_semi")
    return found.select(
        "id", "rf", "lr", "decision", "time",
        *[F.get(F.col("recordData"), i).alias(f) for i, f in enumerate(FEATURES)],
    )


def label_features(log: DataFrame) -> DataFrame:
    """(id, position, feature, value) for records with exactly ten inputs."""
    names = F.array(*[F.lit(f) for f in FEATURES])
    full = distinct_records(log).where(F.size("recordData") == len(FEATURES))
    return full.select("id", F.posexplode("recordData").alias("pos", "value")).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("feature"),
        "value",
    )


def mark_legacy_records(log: DataFrame) -> DataFrame:
    """Distinct legacy records with their parsed instant (``_instant``) and,
    for records that cannot be migrated, the ``_reason``."""
    records = distinct_records(log).withColumn("_instant", parse_record_time(F.col("time")))
    reason = (
        F.when(F.col("recordData").isNull(), "inputs_missing")
        .when(F.size("recordData") != len(FEATURES), "inputs_count")
        .when(F.col("_instant").isNull(), "time_unreadable")
    )
    return records.withColumn("_reason", reason)


def migrated_records(marked: DataFrame) -> DataFrame:
    """Marked legacy records that migrate, in the durable log layout, with the
    time rewritten in UTC."""
    return marked.where(F.col("_reason").isNull()).select(
        "id",
        F.lit(None).cast("bigint").alias("review_id"),
        F.lit(None).cast("bigint").alias("application_id"),
        F.lit(None).cast("bigint").alias("submission_id"),
        "recordData", "rf", "lr", "decision",
        F.col("_instant").alias("decided_at"),
        utc_date(F.col("_instant")).alias("decision_date"),
        record_time_text(F.col("_instant")).alias("time"),
    ).select(*DECISION_RECORD_COLUMNS)


def quarantined_records(marked: DataFrame) -> DataFrame:
    """Marked legacy records that cannot migrate, with their ``reason``."""
    return marked.where(F.col("_reason").isNotNull()).select(
        "id", "recordData", "rf", "lr", "decision", "time", F.col("_reason").alias("reason"))


def legacy_records(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy export rows in the durable log layout, and the quarantine.

    Kept: one row per distinct id with exactly ten inputs and a readable time;
    the time is rewritten in UTC.  Quarantined: the others with ``reason``.
    """
    marked = mark_legacy_records(log)
    return migrated_records(marked), quarantined_records(marked)
