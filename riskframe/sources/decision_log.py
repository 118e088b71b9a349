"""The durable decision log: append-only Parquet partitioned by decision date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.schema import DECISION_RECORD_COLUMNS, DECISION_RECORD_SCHEMA
from riskframe.workspace import finished_versions, path_exists

QUARANTINE_SCHEMA = "review_id bigint, application_id bigint, reason string"


def append_decisions(records: DataFrame, log_path: str) -> None:
    """Append records as they are: nothing is updated, merged or deduplicated.

    Rows are rebalanced on the decision date before the partitioned write, so
    each date's rows land in few files instead of one file per task and date;
    adaptive execution still splits a date that holds many rows.
    """
    (
        records.select(*DECISION_RECORD_COLUMNS)
        .hint("rebalance", "decision_date")
        .write.mode("append")
        .partitionBy("decision_date")
        .parquet(log_path)
    )


def read_decision_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The whole log in record layout; an absent log reads as empty."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], DECISION_RECORD_SCHEMA)
    return spark.read.schema(DECISION_RECORD_SCHEMA).parquet(log_path).select(*DECISION_RECORD_COLUMNS)


def append_new_decisions(records: DataFrame, log_path: str, key: str = "id") -> None:
    """Append only records whose ``key`` the log does not hold yet.

    Makes a rerun, or a replayed stream batch, add nothing.  The check reads
    only the key column of the log.
    """
    spark = records.sparkSession
    existing = read_decision_log(spark, log_path).select(key)
    fresh = records.join(existing, key, "left_anti")
    append_decisions(fresh, log_path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The reviews that are kept apart now, each once with its reason; none if no job has run."""
    versions = finished_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{path}/version={versions[-1]}")


def update_quarantine(kept_apart: DataFrame, reviews: DataFrame, log_path: str, path: str) -> None:
    """Bring the quarantine up to date after a run over ``reviews``, of which ``kept_apart`` weren't recorded.

    Reviews of earlier runs stay with their reason unless this run decided on them
    or the log holds them by now.  Each run writes a new version, so that one that
    fails leaves the last in place.
    """
    spark = reviews.sparkSession
    versions = finished_versions(spark, path)
    decided = reviews.select("review_id").union(read_decision_log(spark, log_path).select("review_id"))
    earlier = read_quarantine(spark, path).join(decided, "review_id", "left_anti")
    columns = ["review_id", "application_id", "reason"]
    version = versions[-1] + 1 if versions else 1
    kept_apart.select(*columns).union(earlier.select(*columns)).write.mode("overwrite").parquet(f"{path}/version={version}")
