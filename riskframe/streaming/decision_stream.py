"""Reviewers' decisions recorded continuously as reviews arrive.

Each micro-batch of reviews, together with the reviews still waiting for
their application, is validated and matched to the scored applications,
which are re-read every batch so applications scored after a review arrived
are found.  Records are added to the log only when their id is not there yet,
so a batch replayed after a failure adds nothing twice.  Rejected reviews are
written under their batch's partition; reviews that match nothing yet are
kept as a versioned waiting set (one version per batch), which is both the
quarantine of unmatched reviews and the input of the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.decisions import build_decisions, newest_of, unmatched_reviews
from riskframe.operators.validate import rejected_reviews
from riskframe.schema import REVIEWS_SCHEMA
from riskframe.sources.decision_log import append_new_decisions, read_decision_log
from riskframe.workspace import materialize, path_exists

_REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]
REJECTED_SCHEMA = "review_id bigint, application_id bigint, reason string"
#: Versions of the waiting set between two batches: the batch's own and those of later retries.
_VERSIONS_PER_BATCH = 1_000_000


class DecisionStream:
    """A restartable decision-recording stream over the review parquet files in
    folder ``source`` (only those matching ``file_pattern`` when given)."""

    def __init__(self, spark: SparkSession, source: str, scored_path: str, validated_path: str,
                 work_dir: str, max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> None:
        self.spark = spark
        self.source = source
        self.scored_path = scored_path
        self.validated_path = validated_path
        self.log_path = f"{work_dir}/log"
        self.rejected_path = f"{work_dir}/rejected"
        self.waiting_path = f"{work_dir}/waiting"
        self.checkpoint = f"{work_dir}/checkpoint"
        self.max_files_per_trigger = max_files_per_trigger
        self.file_pattern = file_pattern

    def _waiting_versions(self) -> list[int]:
        if not path_exists(self.spark, self.waiting_path):
            return []
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.waiting_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        versions = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch=") and \
                    path_exists(self.spark, f"{self.waiting_path}/{name}/_SUCCESS"):
                versions.append(int(name.split("=", 1)[1]))
        return sorted(versions)

    def _waiting_before(self, batch_id: int) -> DataFrame | None:
        earlier = [v for v in self._waiting_versions() if v < batch_id * _VERSIONS_PER_BATCH]
        if not earlier:
            return None
        return self.spark.read.parquet(f"{self.waiting_path}/batch={earlier[-1]}").select(*_REVIEW_COLUMNS)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        (rejected_reviews(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.rejected_path))
        waiting = self._waiting_before(batch_id)
        candidates = batch.select(*_REVIEW_COLUMNS)
        if waiting is not None:
            candidates = candidates.unionByName(waiting)
        self._record(candidates, batch_id * _VERSIONS_PER_BATCH)

    def retry_waiting(self) -> None:
        """Match waiting reviews to applications scored since, without new reviews."""
        versions = self._waiting_versions()
        if versions:
            waiting = self.spark.read.parquet(f"{self.waiting_path}/batch={versions[-1]}").select(*_REVIEW_COLUMNS)
            if not waiting.isEmpty():
                self._record(waiting, versions[-1] + 1)

    def _record(self, candidates: DataFrame, version: int) -> None:
        """Record the reviews that match and keep the others as a version of the waiting set."""
        candidates = candidates.persist()
        try:
            # Only what concerns these reviews is reduced, however long the history is.
            reviewed = materialize(candidates.select("application_id").distinct(), "reviewed-applications")
            scored = newest_of(self.spark.read.parquet(self.scored_path), reviewed)
            validated = self.spark.read.parquet(self.validated_path).join(reviewed, "application_id", "left_semi")
            append_new_decisions(build_decisions(candidates, scored), self.log_path)
            unmatched = unmatched_reviews(candidates, validated)
            still_waiting = candidates.join(unmatched, ["review_id", "application_id"], "inner")
            still_waiting.write.mode("overwrite").parquet(f"{self.waiting_path}/batch={version}")
        finally:
            candidates.unpersist()

    def run_available(self) -> None:
        """Process every review available now, match those still waiting, then stop."""
        reader = self.spark.readStream.schema(REVIEWS_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.file_pattern:
            reader = reader.option("pathGlobFilter", self.file_pattern)
        query = (reader.parquet(self.source).writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        self.retry_waiting()

    def log(self) -> DataFrame:
        return read_decision_log(self.spark, self.log_path)

    def unmatched(self) -> DataFrame:
        """Reviews still waiting for a scored application, with the reason."""
        versions = self._waiting_versions()
        if not versions:
            return self.spark.createDataFrame([], REJECTED_SCHEMA)
        return self.spark.read.parquet(f"{self.waiting_path}/batch={versions[-1]}").select(
            "review_id", "application_id", "reason")

    def rejected(self) -> DataFrame:
        if not path_exists(self.spark, self.rejected_path):
            return self.spark.createDataFrame([], REJECTED_SCHEMA)
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(self.rejected_path).drop("batch_id")
