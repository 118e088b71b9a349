"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.workspace import is_folder, path_exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections applied later
    are pushed into the parquet scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` from: a folder, and a pattern for its files.

    A table of several files is a folder itself.  For one in a single file the
    folder around it is streamed, with the file's name as pattern.
    """
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no such table: {path}")
    return (path, None) if is_folder(spark, path) else (folder, f"{name}.parquet")
