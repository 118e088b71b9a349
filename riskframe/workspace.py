"""Where jobs keep their own intermediate output.

Jobs that must write before they can answer (model saves, the decision log,
stream checkpoints, CSV exports) use a fresh folder under the session's
checkpoint directory, the shared folder a cluster names for exactly this.
The setting is read from the session; only a local session that lacks it gets
one, in the system's temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate output "
            "need a shared folder on the cluster's file system"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir().rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """A folder that stays the same for later sessions: the checkpoint folder that the cluster names."""
    return (spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write df once under the work root and read it back.

    The result no longer depends on executors that may be lost, is computed
    once however often it is used, and has a known size, so that Spark can
    choose a join by it and split that join where a key is hot.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isFile()]


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the tables ``version=<number>`` in a folder that were written to their end, in order."""
    if not path_exists(spark, folder):
        return []
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    return sorted(
        int(name.removeprefix("version=")) for name in names
        if name.startswith("version=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in a folder that were written to their end, in order."""
    if not path_exists(spark, folder):
        return []
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(name for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename one path.  On a checksummed file system (the local one) the
    rename goes through the raw file system, so no checksum file follows the
    data to its new name."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.getClass().getName().endswith("LocalFileSystem"):
        fs = fs.getRawFileSystem()
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short key that changes when the file or folder at path changes."""
    fs, jpath = _fs(spark, path)
    qualified = fs.makeQualified(jpath).toString()
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    raw = f"{qualified}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"
    return uuid.uuid5(uuid.NAMESPACE_URL, raw).hex[:16]
