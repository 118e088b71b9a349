"""Trained models kept under the work root, keyed by the training table and the settings.

A scoring job needs the two models the trainer saved.  ``scoring_models``
returns them, training and saving them first when no save exists for the
current content of the borrowers table; later jobs load the saved copies.
"""

from __future__ import annotations

import json
import zlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.clean import BorrowerCleaner, BorrowerCleanerModel, clean_borrowers, rename_columns
from riskframe.operators.models import FOREST_SETTINGS, LOGISTIC_SETTINGS, fit_forest, fit_logistic, training_rows
from riskframe.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    replication_factor,
    split_train_test,
    upsample_minority,
)
from riskframe.sources.model_store import load_model_once, save_and_keep
from riskframe.sources.tables import load_table, table_path
from riskframe.workspace import fingerprint, path_exists, work_root


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and rebalanced borrowers: the training input of both models."""
    clean = clean_borrowers(load_table(spark, folder, "borrowers"))
    return upsample_minority(clean)


def holdout_sides(raw: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                  test_fraction: float = DEFAULT_TEST_FRACTION, cleaner: BorrowerCleanerModel | None = None):
    """Holdout protocol over a renamed, uncleaned table.

    Split by key first; fill values and the replication factor come from the
    training side only; the test side is cleaned with the training fills and
    never upsampled.  A cleaner already fitted on the same training side may
    be passed in.  Returns (train, test, k, cleaner).
    """
    return prepared_sides(*split_train_test(rename_columns(raw), key, seed, test_fraction), cleaner)


def prepared_sides(train_raw: DataFrame, test_raw: DataFrame, cleaner: BorrowerCleanerModel | None = None):
    """(train, test, k, cleaner): both sides cleaned with the fills of the first, which alone is rebalanced."""
    cleaner = cleaner or BorrowerCleaner().fit(train_raw)
    train_clean = cleaner.transform(train_raw)
    k = replication_factor(train_clean)
    return upsample_minority(train_clean, k), cleaner.transform(test_raw), k, cleaner


def holdout_test_side(spark: SparkSession, folder: str) -> DataFrame:
    """The holdout test side cleaned with the training fills saved next to the
    holdout models (fitting them first if needed)."""
    scoring_models(spark, folder, kind="holdout")
    cleaner = BorrowerCleanerModel.load(f"{_model_dir(spark, folder, 'holdout')}/cleaner")
    renamed = rename_columns(load_table(spark, folder, "borrowers"))
    _, test_raw = split_train_test(renamed)
    return cleaner.transform(test_raw)


def _model_dir(spark: SparkSession, folder: str, kind: str) -> str:
    settings = json.dumps([LOGISTIC_SETTINGS, FOREST_SETTINGS], sort_keys=True)
    key = f"{fingerprint(spark, table_path(folder, 'borrowers'))}-{zlib.crc32(settings.encode()):08x}"
    return f"{work_root(spark)}/models/{kind}-{key}"


def _saved(spark: SparkSession, base: str) -> bool:
    parts = ("logistic", "forest", "cleaner") if base.rsplit("/", 1)[-1].startswith("holdout-") \
        else ("logistic", "forest")
    return all(path_exists(spark, f"{base}/{m}/metadata/_SUCCESS") for m in parts)


def train_and_save(spark: SparkSession, folder: str, kind: str = "full") -> tuple[PipelineModel, PipelineModel]:
    """Fit both models and save them, replacing earlier saves; returns the live models."""
    if kind == "full":
        train = training_table(spark, folder)
    elif kind == "holdout":
        train, _, _, cleaner = holdout_sides(load_table(spark, folder, "borrowers"))
    else:
        raise ValueError(f"unknown model set {kind}")
    with training_rows(train) as rows:
        logistic, forest = fit_logistic(rows), fit_forest(rows)
    base = _model_dir(spark, folder, kind)
    if kind == "holdout":
        cleaner.write().overwrite().save(f"{base}/cleaner")
    save_and_keep(spark, logistic, f"{base}/logistic")
    save_and_keep(spark, forest, f"{base}/forest")
    return logistic, forest


def saved_model_paths(spark: SparkSession, folder: str, kind: str = "full") -> tuple[str, str]:
    base = _model_dir(spark, folder, kind)
    return f"{base}/logistic", f"{base}/forest"


def scoring_models(spark: SparkSession, folder: str, kind: str = "full") -> tuple[PipelineModel, PipelineModel]:
    """The saved models for the folder's borrowers, trained first if needed."""
    base = _model_dir(spark, folder, kind)
    if not _saved(spark, base):
        train_and_save(spark, folder, kind)
    return load_model_once(spark, f"{base}/logistic"), load_model_once(spark, f"{base}/forest")
