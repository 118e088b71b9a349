"""CSV export that fails loudly and never overwrites existing output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.workspace import delete_own_path, list_files, path_exists, rename_path


#: Keep spaces around texts, and quotes and line breaks inside them.
_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: An empty field is a null and a quoted empty one an empty text, so nothing else may stand for null.
_READ = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\x00"}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what write_csv wrote, every value as it was.

    A file is read by one task, since texts may hold line breaks; an export of
    many part files is read in parallel.
    """
    return spark.read.schema(schema).options(**_READ).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as comma-separated text with one header line.

    Nulls become empty fields and empty texts quoted ones.  Writing to an existing path raises
    ``FileExistsError`` and leaves it untouched; any write error propagates.

    By default the table is written as a folder of part files, one per task.
    With ``single_file`` the rows are funnelled through one writer task into a
    staging folder next to ``path`` and the single part file is renamed to
    ``path``; the staging folder is removed only after the rename succeeded.
    Only ask for one file when a consumer needs it: one task writes it all.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    if not single_file:
        df.write.mode("errorifexists").options(**_WRITE).csv(path)
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.mode("errorifexists").options(**_WRITE).csv(staging)
    parts = [p for p in list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    if path_exists(spark, path):
        raise FileExistsError(f"output path appeared while writing: {path}")
    rename_path(spark, parts[0], path)
    delete_own_path(spark, staging)
    return path
