"""A lasting table of bureau exports, to which each export file is added once.

Every run writes to folders of its own below the table's path: first its lines,
by kind, and last its entries in the register of loaded files.  Only runs whose
entries were written to their end count, so one that stops midway leaves nothing
behind that a reader sees, and the next loads its files as if they were new.
Files of earlier runs are never written again.  One run may load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schema import EXPORT_FIELDS
from riskframe.sources.borrower_csv import classify_export_lines
from riskframe.workspace import finished_folders

REGISTER_SCHEMA = "file_name string, run int, lines bigint, headers bigint, blank bigint, kept bigint, malformed bigint"
_TYPED = ", ".join(f"`{name}` {kind}" for name, kind in EXPORT_FIELDS)
_LINES_SCHEMA = f"file_name string, line_id bigint, reason string, bad_field string, line string, {_TYPED}, load string, kind string"


def _loads(spark: SparkSession, table_path: str) -> list[str]:
    return [name.removeprefix("load=") for name in finished_folders(spark, f"{table_path}/register")]


def read_register(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per loaded file: the run that loaded it and its lines of each kind."""
    loads = _loads(spark, table_path)
    if not loads:
        return spark.createDataFrame([], REGISTER_SCHEMA)
    return spark.read.schema(REGISTER_SCHEMA).parquet(*[f"{table_path}/register/load={load}" for load in loads])


def _lines_of_kind(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    loads = _loads(spark, table_path)
    if not loads:
        return spark.createDataFrame([], _LINES_SCHEMA)
    lines = spark.read.schema(_LINES_SCHEMA).parquet(f"{table_path}/lines")
    return lines.where(F.col("load").isin(loads) & (F.col("kind") == kind))


def read_exports(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed rows of all loaded files, with the file and line they came from."""
    return _lines_of_kind(spark, table_path, "kept").select("file_name", "line_id", *[n for n, _ in EXPORT_FIELDS])


def read_malformed(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines of loaded files that are no rows, with the reason and the first bad field."""
    return _lines_of_kind(spark, table_path, "malformed").select("file_name", "line_id", "reason", "bad_field", "line")


def ingest_exports(lines: DataFrame, table_path: str, null_value: str | None = "NA") -> None:
    """Add the files of ``lines`` (file_name, line and, if known, line_id) that the table at ``table_path`` lacks.

    Each line is parsed once and written under its kind; the register's counts are
    taken from what was written.
    """
    spark = lines.sparkSession
    load, run = uuid.uuid4().hex, len(_loads(spark, table_path)) + 1
    target = f"{table_path}/lines/load={load}"
    line_id = F.col("line_id") if "line_id" in lines.columns else F.lit(None)
    new = lines.select("file_name", line_id.cast("bigint").alias("line_id"), "line").join(
        read_register(spark, table_path).select("file_name"), "file_name", "left_anti")
    classified = classify_export_lines(new, null_value=null_value)
    classified.select(
        "file_name", "line_id", F.col("_reason").alias("reason"), F.col("_bad_field").alias("bad_field"),
        F.when(F.col("_kind") == "malformed", F.col("_text")).alias("line"),
        *[n for n, _ in EXPORT_FIELDS], F.col("_kind").alias("kind"),
    ).write.partitionBy("kind").parquet(target)

    def of_kind(kind: str):
        return F.count_if(F.col("kind") == kind)

    written = spark.read.schema("file_name string, kind string").parquet(target)
    written.groupBy("file_name").agg(
        F.lit(run).alias("run"), F.count("*").alias("lines"), of_kind("header").alias("headers"),
        of_kind("blank").alias("blank"), of_kind("kept").alias("kept"), of_kind("malformed").alias("malformed"),
    ).write.parquet(f"{table_path}/register/load={load}")
