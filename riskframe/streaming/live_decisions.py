"""Applications scored and reviewers' decisions recorded by one continuous job.

Both tables arrive as streams of one query, with one checkpoint.  A review belongs
to the latest accepted submission that its reviewer could see, which may arrive
after the review, or after a worse match was found.  So each batch only adds
matches: its reviews with all submissions so far, and earlier reviews with its
submissions.  The log takes the latest match of each review, which is the same in
whatever order the rows came.  A redelivered row adds a match that is there already.
Each batch writes under its own id, so one that is replayed adds nothing twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.as_of import with_latest_before
from riskframe.operators.decisions import stable_record_id
from riskframe.operators.scoring import score_validated
from riskframe.operators.validate import parse_application_fields, rejected_submissions
from riskframe.schema import APPLICATIONS_SCHEMA, REVIEWS_SCHEMA
from riskframe.streaming.scoring_stream import REJECTED_SCHEMA, write_batch_partition
from riskframe.workspace import materialize, path_exists

_REVIEW = "review_id bigint, application_id bigint, decided_at timestamp, comments string"
_SUBMISSION = ("submitted_at timestamp, submission_id bigint, application_id bigint, inputs array<string>, "
               "lr string, rf string")
_MATCH = f"{_REVIEW}, latest struct<{_SUBMISSION.replace(' ', ':').replace(',:', ', ')}>"


class LiveDecisions:
    """A restartable job over two (folder, file pattern or None) sources of parquet files."""

    def __init__(self, spark: SparkSession, applications: tuple[str, str | None], reviews: tuple[str, str | None],
                 work_dir: str, logistic: PipelineModel, forest: PipelineModel, max_files_per_trigger: int | None = None) -> None:
        self.spark = spark
        self.applications = applications
        self.reviews = reviews
        self.work_dir = work_dir
        self.logistic = logistic
        self.forest = forest
        self.max_files_per_trigger = max_files_per_trigger

    def _stream(self, source: tuple[str, str | None], schema, name: str) -> DataFrame:
        folder, pattern = source
        reader = self.spark.readStream.schema(schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.parquet(folder).select(F.struct(*schema.names).alias(name))

    def _written(self, name: str, schema: str) -> DataFrame:
        path = f"{self.work_dir}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(path)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed = parse_application_fields(batch.where("submission is not null").select("submission.*"))
            write_batch_partition(rejected_submissions(parsed), batch_id, f"{self.work_dir}/rejected")
            write_batch_partition(score_validated(parsed, self.logistic, self.forest), batch_id, f"{self.work_dir}/scored")
            write_batch_partition(batch.where("review is not null").select("review.*"), batch_id, f"{self.work_dir}/reviews")
        finally:
            batch.unpersist()
        is_new, is_earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        reviews = self._written("reviews", _REVIEW).where("comments is not null and decided_at is not null")
        scored = self._written("scored", _SUBMISSION)
        matches = self._matches(reviews.where(is_new), scored.where(is_new | is_earlier))
        first = scored.where(is_new).agg(F.min(F.unix_micros("submitted_at"))).first()[0]
        if first is not None:
            # Only reviews decided since the batch's first submission can belong to one of them.
            since = reviews.where(is_earlier & (F.col("decided_at") >= F.timestamp_micros(F.lit(first))))
            matches = matches.unionByName(self._matches(since, scored.where(is_new)))
        write_batch_partition(matches, batch_id, f"{self.work_dir}/matches")

    def _matches(self, reviews: DataFrame, scored: DataFrame) -> DataFrame:
        """Each review with the latest submission that its reviewer could see.

        It is found by ids and times alone, and its answers then looked up by submission, so
        that those of a hot application never meet in one task.
        """
        applications = materialize(reviews.select("application_id").distinct(), "reviewed-applications")
        times = scored.select("application_id", "submitted_at", "submission_id").join(
            applications, "application_id", "left_semi")
        found = with_latest_before(
            reviews.drop("batch_id"), times, "application_id", "decided_at", "submitted_at", "submission_id")
        submissions = scored.select(F.struct(
            "submitted_at", "submission_id", "application_id", "inputs", "lr", "rf").alias("submission"))
        same = (F.col("latest.submission_id").eqNullSafe(F.col("submission.submission_id"))
                & (F.col("latest.application_id") == F.col("submission.application_id"))
                & (F.col("latest.submitted_at") == F.col("submission.submitted_at")))
        return found.join(submissions, same).select(
            *[c for c in found.columns if c != "latest"], F.col("submission").alias("latest"))

    def run_available(self) -> None:
        """Process all rows of both streams that are there now, then stop."""
        both = self._stream(self.applications, APPLICATIONS_SCHEMA, "submission").unionByName(
            self._stream(self.reviews, REVIEWS_SCHEMA, "review"), allowMissingColumns=True)
        query = (both.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def log(self) -> DataFrame:
        """One record per review that has an accepted submission at or before its time."""
        found = self._written("matches", _MATCH).groupBy("review_id").agg(
            F.max("latest").alias("latest"), F.max(F.struct("application_id", "comments", "decided_at")).alias("review"))
        return found.select(
            stable_record_id(F.col("review_id")).alias("id"), "review_id", "review.application_id", "latest.submission_id",
            F.col("latest.inputs").alias("recordData"), "latest.rf", "latest.lr",
            F.col("review.comments").alias("decision"), "review.decided_at")

    def unrecorded(self) -> DataFrame:
        """Every other review once, with the first reason that holds."""
        reviews = self._written("reviews", _REVIEW).drop("batch_id").distinct()
        recorded = self._written("matches", _MATCH).select("review_id")
        return reviews.join(recorded, "review_id", "left_anti").select(
            "review_id", "application_id",
            F.when(F.col("comments").isNull(), "comments required").when(F.col("decided_at").isNull(), "no_time")
            .otherwise("no_earlier_submission").alias("reason"))

    def rejected(self) -> DataFrame:
        """Submissions that failed validation, each once, with their errors and texts."""
        return self._written("rejected", REJECTED_SCHEMA).drop("batch_id").distinct()
