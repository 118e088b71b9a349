"""Applications scored continuously as they arrive.

The source is read as a file stream with a declared schema.  A redelivered
submission is dropped by streaming de-duplication on ``submission_id`` (its
state lives in the checkpoint, so a copy arriving after a restart is dropped
too).  Each micro-batch is validated and scored with models loaded once per
job; scored rows and rejected submissions are written under a ``batch_id``
partition with dynamic partition overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.  Late
``submitted_at`` values need no watermark: scoring is stateless and the
de-duplication keys on the id, not the time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.scoring import SCORED_COLUMNS, score_validated
from riskframe.operators.validate import parse_application_fields, rejected_submissions
from riskframe.schema import APPLICATIONS_SCHEMA, FEATURES
from riskframe.workspace import path_exists


# Declared, because a folder that no row was written to has no schema of its own.
SCORED_SCHEMA = ("submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>, "
                 "lr string, rf string, lr_probability double, rf_probability double")
REJECTED_SCHEMA = "submission_id bigint, application_id bigint, submitted_at timestamp, errors array<string>, " + ", ".join(
    f"{f}_text string" for f in FEATURES)


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows under its id; a batch that is replayed replaces what it wrote before."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


class ScoringStream:
    """A restartable scoring stream over the parquet files in folder ``source``
    (only those matching ``file_pattern`` when given)."""

    def __init__(self, spark: SparkSession, source: str, work_dir: str, logistic: PipelineModel,
                 forest: PipelineModel, max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> None:
        self.spark = spark
        self.source = source
        self.sink = f"{work_dir}/scored"
        self.quarantine = f"{work_dir}/rejected"
        self.checkpoint = f"{work_dir}/checkpoint"
        self.logistic = logistic
        self.forest = forest
        self.max_files_per_trigger = max_files_per_trigger
        self.file_pattern = file_pattern

    def _input(self) -> DataFrame:
        reader = self.spark.readStream.schema(APPLICATIONS_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.file_pattern:
            reader = reader.option("pathGlobFilter", self.file_pattern)
        return reader.parquet(self.source).dropDuplicates(["submission_id"])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            validated = parse_application_fields(batch)
            write_batch_partition(rejected_submissions(validated), batch_id, self.quarantine)
            write_batch_partition(score_validated(validated, self.logistic, self.forest), batch_id, self.sink)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = True):
        """Start the query; with ``available_now`` it stops once caught up."""
        writer = (self._input().writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_available(self) -> None:
        """Process everything available now, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def results(self) -> DataFrame:
        """All scored rows written so far."""
        if not path_exists(self.spark, self.sink):
            return self.spark.createDataFrame([], SCORED_SCHEMA)
        return self.spark.read.schema(SCORED_SCHEMA).parquet(self.sink).select(*SCORED_COLUMNS)

    def rejected(self) -> DataFrame:
        if not path_exists(self.spark, self.quarantine):
            return self.spark.createDataFrame([], REJECTED_SCHEMA)
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(self.quarantine).drop("batch_id")
