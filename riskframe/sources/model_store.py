"""Saving and loading fitted scoring pipelines.

Loading a pipeline reads its metadata and stage data with several small Spark
jobs.  ``load_model_once`` keeps loaded pipelines in this process, keyed by
the saved folder's path and a fingerprint of its content (size, file count,
modification time), so a long-lived session loads each saved model once and
a model saved again over the same path is reloaded.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskframe.workspace import fingerprint, path_exists

_LOADED: dict[tuple[str, str], PipelineModel] = {}


def _is_saved_pipeline(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a saved pipeline model (its metadata names it)."""
    if not path_exists(spark, f"{path}/metadata"):
        return False
    try:
        meta = spark.read.text(f"{path}/metadata").first()
    except Exception:
        return False
    return meta is not None and "PipelineModel" in meta[0]


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline with its preparation stages.

    An earlier saved pipeline at ``path`` is replaced; any other existing
    content at ``path`` is left alone and the save fails.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None and path_exists(spark, path) and not _is_saved_pipeline(spark, path):
        raise FileExistsError(f"{path} exists and is not a saved model; not replacing it")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing or unreadable model raises."""
    return PipelineModel.load(path)


def load_model_once(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline, reusing this process's copy while the saved
    files are unchanged."""
    key = (path, fingerprint(spark, path))
    model = _LOADED.get(key)
    if model is None:
        model = load_model(path)
        for stale in [k for k in _LOADED if k[0] == path]:
            del _LOADED[stale]
        _LOADED[key] = model
    return model


def save_and_keep(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline and keep the fitted object as this process's loaded copy
    of the files just written, so the next load does not read them back."""
    save_model(model, path)
    for stale in [k for k in _LOADED if k[0] == path]:
        del _LOADED[stale]
    _LOADED[(path, fingerprint(spark, path))] = model
