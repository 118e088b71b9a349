"""Decision-log jobs: building, appending and reading decision records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import decisions, validate
from riskframe.operators.models import score_both
from riskframe.operators.scoring import class_text
from riskframe.plans.application_reports import scored_applications, write_scored_and_status
from riskframe.plans.model_registry import scoring_models
from riskframe.schema import FEATURES
from riskframe.sources.decision_log import append_decisions as append_to_log
from riskframe.sources.decision_log import append_new_decisions, read_decision_log, read_quarantine, update_quarantine
from riskframe.sources.tables import load_table, stream_source
from riskframe.workspace import fresh_dir, materialize

#: 2026-07-01 00:00 UTC
MIDDLE_OF_2026_MICROS = 1_782_864_000_000_000


def validate_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each review checked for its required comment field."""
    return validate.validate_decisions(load_table(spark, folder, "reviews"))


def build_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decision records of accepted reviews matched to scored applications."""
    return decisions.build_decisions(load_table(spark, folder, "reviews"), scored_applications(spark, folder))


def append_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Records appended to an empty log in two batches split at 2026-07-01;
    returns the whole log read back."""
    work = fresh_dir(spark, "decisions")
    build_decisions(spark, folder).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    first = F.col("decision_date") < F.lit("2026-07-01").cast("date")
    log = f"{work}/log"
    append_to_log(records.where(first), log)
    append_to_log(records.where(~first), log)
    return read_decision_log(spark, log)


def record_decisions_job(reviews: DataFrame, validated: DataFrame, scored: DataFrame, log_path: str,
                         quarantine_path: str) -> None:
    """The decision job: add to the log the records whose id it does not hold yet, and
    keep rejected and unmatched reviews in the quarantine, each once over all runs.

    ``validated`` holds (application_id, accepted) per submission or per
    application; ``scored`` the scored accepted submissions.
    """
    append_new_decisions(decisions.build_decisions(reviews, scored), log_path)
    rejected = validate.rejected_reviews(reviews).select("review_id", "application_id", "reason")
    update_quarantine(rejected.union(decisions.unmatched_reviews(reviews, validated)), reviews, log_path, quarantine_path)


def record_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole decision job over an empty log; returns the log."""
    work = fresh_dir(spark, "record-decisions")
    scored_path, status_path = write_scored_and_status(spark, folder, work)
    record_decisions_job(load_table(spark, folder, "reviews"), spark.read.parquet(status_path),
                         spark.read.parquet(scored_path), f"{work}/log", f"{work}/quarantine")
    return read_decision_log(spark, f"{work}/log")


def stream_record_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews recorded as a stream against the scored applications, run,
    stopped and restarted over the same checkpoint; returns the log."""
    from riskframe.streaming.decision_stream import DecisionStream

    work = fresh_dir(spark, "decision-stream")
    scored_path, status_path = write_scored_and_status(spark, folder, work)
    source, pattern = stream_source(spark, folder, "reviews")
    stream = DecisionStream(spark, source, scored_path, status_path, work, file_pattern=pattern)
    stream.run_available()
    stream.run_available()
    return stream.log()


def live_decision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Applications and reviews processed as two streams of one job, stopped and restarted; returns the log.

    Each review is recorded with the answers its reviewer could see.  The reviews that
    can't be recorded are written beside the log.
    """
    from riskframe.streaming.live_decisions import LiveDecisions

    work = fresh_dir(spark, "live-decisions")
    job = LiveDecisions(spark, stream_source(spark, folder, "applications"), stream_source(spark, folder, "reviews"),
                        work, *scoring_models(spark, folder))
    job.run_available()
    job.run_available()
    job.unrecorded().write.parquet(f"{work}/unrecorded")
    return job.log()


def list_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """All legacy records as summaries, numbered oldest first."""
    return decisions.list_decisions(load_table(spark, folder, "decision_log"))


def lookup_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Records fetched by id, inputs unpacked.

    The ids asked for are every id of the log plus each id in upper case,
    which matches nothing because ids compare exactly.
    """
    log = load_table(spark, folder, "decision_log")
    ids = log.select("id").unionByName(log.select(F.upper("id").alias("id")))
    return decisions.lookup_decision(log, ids)


def label_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each legacy record's ten inputs paired with the feature names."""
    return decisions.label_features(load_table(spark, folder, "decision_log"))


def import_legacy_job(export: DataFrame, log_path: str, quarantine_dir: str, run_tag: str) -> None:
    """Add the records of the old log that the durable one lacks; quarantine malformed ones with their reason."""
    marked = decisions.mark_legacy_records(export).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decisions.quarantined_records(marked).withColumn("run", F.lit(run_tag)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(quarantine_dir)
        append_new_decisions(decisions.migrated_records(marked), log_path)
    finally:
        marked.unpersist()


def import_legacy_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy export migrated into an empty durable log; returns the log."""
    work = fresh_dir(spark, "legacy-import")
    import_legacy_job(load_table(spark, folder, "decision_log"), f"{work}/log", f"{work}/quarantine", "1")
    return read_decision_log(spark, f"{work}/log")


def rescore_decision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every past decision's inputs scored by the present models, next to the classes of its time.

    Records whose inputs can't be parsed are written apart, with the failing fields.
    """
    records = decisions.migrated_records(decisions.mark_legacy_records(load_table(spark, folder, "decision_log")))
    parsed = materialize(validate.parse_application_fields(records.select(
        "id", "decided_at", F.col("lr").alias("lr_then"), F.col("rf").alias("rf_then"),
        *[F.get("recordData", F.lit(i)).alias(f) for i, f in enumerate(FEATURES)])), "decision-inputs")
    parsed.where(~F.col("accepted")).select("id", "errors", *[f"{f}_text" for f in FEATURES]).write.parquet(
        fresh_dir(spark, "unreadable-decision-inputs"))
    scored = score_both(*scoring_models(spark, folder), parsed.where("accepted")).select(
        "id", "decided_at", "lr_then", class_text("lr_prediction").alias("lr_now"),
        "rf_then", class_text("rf_prediction").alias("rf_now"))
    same = F.col("lr_now").eqNullSafe(F.col("lr_then")) & F.col("rf_now").eqNullSafe(F.col("rf_then"))
    return scored.withColumn("changed", ~same)


def decision_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews that the decision job kept apart, each with its reason."""
    work = fresh_dir(spark, "record-decisions")
    scored_path, status_path = write_scored_and_status(spark, folder, work)
    record_decisions_job(load_table(spark, folder, "reviews"), spark.read.parquet(status_path),
                         spark.read.parquet(scored_path), f"{work}/log", f"{work}/quarantine")
    return read_quarantine(spark, f"{work}/quarantine")


def decision_history(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """One durable log over several runs, listed oldest first.

    The old log is migrated, then the reviews up to the middle of 2026 and then
    all reviews are recorded.  Each run finds what earlier ones left at
    ``log_path``, by default a new log, and adds only what is missing.  Reviews that
    can't be recorded are in the quarantine beside it.
    """
    work = fresh_dir(spark, "decision-history")
    log_path = log_path or f"{work}/log"
    import_legacy_job(load_table(spark, folder, "decision_log"), log_path, f"{work}/legacy-quarantine", "1")
    scored_path, status_path = write_scored_and_status(spark, folder, work)
    status, reviews = spark.read.parquet(status_path), load_table(spark, folder, "reviews")
    # Both runs find their answers among these few, instead of each among all submissions.
    scored = decisions.reviewed_submissions(reviews, spark.read.parquet(scored_path))
    early = reviews.where(F.col("decided_at") < F.timestamp_micros(F.lit(MIDDLE_OF_2026_MICROS)))
    record_decisions_job(early, status, scored, log_path, f"{log_path}-quarantine")
    record_decisions_job(reviews, status, scored, log_path, f"{log_path}-quarantine")
    return decisions.decision_history(read_decision_log(spark, log_path))


def latest_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's latest valid review and its count of valid reviews."""
    return decisions.latest_decision(load_table(spark, folder, "reviews"))


def decision_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews, applications reviewed and blank comments per UTC day."""
    return decisions.decision_counts_by_day(load_table(spark, folder, "reviews"))

