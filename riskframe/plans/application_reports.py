"""Validation and scoring jobs over the applications of a data folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.times import utc_date
from riskframe.operators import applicants, calibrate, change_points, decisions, forest_reasons, monitoring, scoring, validate
from riskframe.operators.clean import BorrowerCleaner, clean_borrowers, rename_columns
from riskframe.operators.models import logistic_coefficients, score_both
from riskframe.schema import FEATURES, LABEL
from riskframe.plans import training
from riskframe.plans.model_registry import holdout_test_side, scoring_models
from riskframe.sources.borrower_csv import read_borrower_lines
from riskframe.sources.model_store import load_model
from riskframe.sources.tables import load_table, stream_source
from riskframe.streaming.scoring_stream import REJECTED_SCHEMA, ScoringStream
from riskframe.workspace import durable_root, fresh_dir, materialize


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_applications(load_table(spark, folder, "applications"))


def scored_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted submissions scored by the saved models (not written)."""
    logistic, forest = scoring_models(spark, folder)
    return scoring.score_validated(_validated(spark, folder), logistic, forest)


def run_scoring_job(applications: DataFrame, logistic: PipelineModel, forest: PipelineModel,
                    output_dir: str) -> DataFrame:
    """Batch scoring job: validate, write rejected submissions with their field
    errors to ``output_dir/rejected``, score the accepted ones with both models
    and write them to ``output_dir/scored``; returns the scored table read back.
    """
    spark = applications.sparkSession
    validated = validate.validate_applications(applications).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        validate.rejected_submissions(validated).write.mode("errorifexists").parquet(f"{output_dir}/rejected")
        scoring.score_validated(validated, logistic, forest).write.mode("errorifexists").parquet(
            f"{output_dir}/scored")
    finally:
        validated.unpersist()
    return spark.read.parquet(f"{output_dir}/scored").select(*scoring.SCORED_COLUMNS)


def write_scored_and_status(spark: SparkSession, folder: str, output_dir: str) -> tuple[str, str]:
    """Validate the applications once, then write the scored accepted
    submissions and each application's validation status (whether it has an
    accepted submission).  Returns the two table paths."""
    logistic, forest = scoring_models(spark, folder)
    validated = _validated(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored_path, status_path = f"{output_dir}/scored", f"{output_dir}/status"
    try:
        scoring.score_validated(validated, logistic, forest).write.parquet(scored_path)
        (validated.groupBy("application_id").agg(F.max(F.col("accepted").cast("int")).cast("boolean").alias("accepted"))
         .write.parquet(status_path))
    finally:
        validated.unpersist()
    return scored_path, status_path


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of each feature: the cleaned training borrowers
    against the accepted applications, over ten training-quantile bins."""
    reference = clean_borrowers(load_table(spark, folder, "borrowers"))
    current = validate.accepted_submissions(_validated(spark, folder))
    return monitoring.population_stability(reference, current, list(FEATURES))


def application_change_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each feature, the day on which accepted applications changed most, and how likely that is chance."""
    accepted = validate.accepted_submissions(_validated(spark, folder))
    return change_points.change_days(accepted.withColumn("day", utc_date(F.col("submitted_at"))), "day", FEATURES)


def validate_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct submission with its parsed fields and failing fields;
    rejected ones are also written with their errors."""
    validated = materialize(_validated(spark, folder), "validated")
    validate.rejected_submissions(validated).write.parquet(fresh_dir(spark, "rejected-submissions"))
    return validate.validation_report(validated)


def score_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The batch scoring job with models loaded once; written, then returned."""
    logistic, forest = scoring_models(spark, folder)
    return run_scoring_job(load_table(spark, folder, "applications"), logistic, forest,
                           fresh_dir(spark, "scoring"))


def scoring_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions that a scoring run rejected, with their errors and the ten texts as submitted."""
    logistic, forest = scoring_models(spark, folder)
    output = fresh_dir(spark, "scoring")
    run_scoring_job(load_table(spark, folder, "applications"), logistic, forest, output)
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{output}/rejected").select(
        "submission_id", "errors", F.array(*[f"{f}_text" for f in FEATURES]).alias("inputs"))


def retrain_and_score(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Both models trained from the export lines and saved under ``model_path``,
    then the applications scored with the models loaded from there.

    The test AUC of each model is written beside them, one table per run.  By default
    the models replace those of earlier releases under the shared folder.
    """
    model_path = model_path or f"{durable_root(spark)}/models/release"
    lines = load_table(spark, folder, "borrower_lines")
    for name in ("logistic", "forest"):
        metrics = training.run_experiment(lines, name, f"{model_path}/{name}")
        metrics.write.mode("append").parquet(f"{model_path}/test-auc")
    models = [load_model(f"{model_path}/{name}") for name in ("logistic", "forest")]
    scored = run_scoring_job(load_table(spark, folder, "applications"), *models, fresh_dir(spark, "scoring"))
    return scored.select("submission_id", "application_id", "lr", "rf", "lr_probability", "rf_probability")


def predict_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """The regression's class for every accepted submission."""
    return scored_applications(spark, folder).select("submission_id", "application_id", "lr")


def predict_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's class for every accepted submission."""
    return scored_applications(spark, folder).select("submission_id", "application_id", "rf")


def distress_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' distress probabilities for every accepted submission."""
    return scored_applications(spark, folder).select(
        "submission_id", "application_id", "lr_probability", "rf_probability")


def decline_reasons(spark: SparkSession, folder: str, top: int = 4) -> DataFrame:
    """For each submission the regression flags, the features that raised its risk most."""
    logistic, forest = scoring_models(spark, folder)
    means = clean_borrowers(load_table(spark, folder, "borrowers")).agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    scored = scoring.score_fields(_validated(spark, folder), logistic, forest)
    return applicants.decline_reasons(
        scored.where(F.col("lr") == "1.0"), dict(logistic_coefficients(logistic)), means.asDict(), top)


def forest_decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """For each submission the forest flags, how much each answer moved its score."""
    logistic, forest = scoring_models(spark, folder)
    scored = scoring.score_fields(_validated(spark, folder), logistic, forest)
    return forest_reasons.forest_decline_reasons(scored.where(F.col("rf") == "1.0"), forest)


def calibrated_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' probabilities for every accepted submission, before and after correcting them.

    Models and corrections come from different sides of the holdout split.  The
    squared error of each model, before and after, is written under the work root.
    """
    models = scoring_models(spark, folder, kind="holdout")
    test = materialize(score_both(*models, holdout_test_side(spark, folder)).select(
        LABEL, "lr_probability", "rf_probability"), "calibration-side")
    scored = scoring.score_fields(_validated(spark, folder), *models).select(
        "submission_id", "application_id", "lr_probability", "rf_probability")
    for model in ("lr", "rf"):
        correction = calibrate.fit_correction(test, f"{model}_probability")
        test = calibrate.correct(test, correction, f"{model}_probability", f"{model}_calibrated")
        scored = calibrate.correct(scored, correction, f"{model}_probability", f"{model}_calibrated")
    errors = calibrate.squared_errors(test, {
        "logistic": ("lr_probability", "lr_calibrated"), "forest": ("rf_probability", "rf_calibrated")})
    errors.write.parquet(fresh_dir(spark, "calibration-errors"))
    return scored


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Applications sent again with other answers: what changed, and both models' classes before and after."""
    return applicants.resubmission_changes(
        scoring.score_fields(_validated(spark, folder), *scoring_models(spark, folder)))


def score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every borrower of a new export scored by the saved models; gaps are filled as in the training table."""
    logistic, forest = scoring_models(spark, folder)
    cleaner = BorrowerCleaner().fit(rename_columns(load_table(spark, folder, "borrowers")))
    lines = load_table(spark, folder, "borrower_lines")
    rows = rename_columns(read_borrower_lines(lines, null_value="NA", keep=("line_id",))).drop(LABEL)
    return score_both(logistic, forest, cleaner.transform(rows)).select(
        "line_id", F.col("_c0").alias("record_no"), "Age", "MonthlyIncome", "Dependents",
        "lr_probability", "rf_probability")


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulation of the two models' classes over accepted submissions."""
    return decisions.model_agreement(scored_applications(spark, folder))


def daily_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Scored submissions and flags of each model per UTC day."""
    return decisions.daily_flag_rates(scored_applications(spark, folder))


def pending_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with an accepted submission and no commented review yet."""
    return decisions.pending_reviews(_validated(spark, folder), load_table(spark, folder, "reviews"))


def unmatched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Commented reviews whose application has no accepted submission."""
    return decisions.unmatched_reviews(load_table(spark, folder, "reviews"), _validated(spark, folder))


def rejection_counts_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Validation failures per UTC day and field."""
    return decisions.rejection_counts_by_field(_validated(spark, folder))


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The applications table scored as a stream, run, stopped and restarted
    over the same checkpoint; returns the sink's rows."""
    logistic, forest = scoring_models(spark, folder)
    source, pattern = stream_source(spark, folder, "applications")
    stream = ScoringStream(spark, source, fresh_dir(spark, "score-stream"), logistic, forest, file_pattern=pattern)
    stream.run_available()
    stream.run_available()
    return stream.results().select(*scoring.SCORED_COLUMNS)

