"""Replace saved models by newly trained ones, but only by better ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.clean import BorrowerCleaner, BorrowerCleanerModel, drop_index, rename_columns
from riskframe.operators.evaluate import exact_auc
from riskframe.operators.models import FOREST_THRESHOLD, score_with, train_forest, train_logistic
from riskframe.operators.resampling import auc_gain_bounds
from riskframe.operators.sampling import split_train_test
from riskframe.plans.model_registry import prepared_sides, scoring_models
from riskframe.schema import LABEL
from riskframe.sources.borrower_csv import read_borrower_lines
from riskframe.sources.model_store import load_model, save_model
from riskframe.sources.tables import load_table
from riskframe.workspace import fresh_dir, materialize, path_exists

RESULT = ("model string, test_rows bigint, auc_saved double, auc_new double, low double, high double, "
          "replaced boolean")


def with_fills(model: PipelineModel, cleaner: BorrowerCleanerModel) -> PipelineModel:
    """A model that fills gaps itself, by ``cleaner`` unless it already has fill values of its own."""
    if isinstance(model.stages[0], BorrowerCleanerModel):
        return model
    return PipelineModel([cleaner, *model.stages])


def _scored(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """``rows`` as they are, gaps included, with the probability ``name``."""
    kept = rows.withColumn("unfilled", F.struct(*rows.columns))
    return score_with(model, kept, "m", FOREST_THRESHOLD).select("unfilled.*", F.col("m_probability").alias(name))


def challenge_models(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Both models trained on the newest export; each replaces the saved one only if it is surely better.

    Saved and new model score the same test rows of the export, each with the fill
    values of its own training.  The new one is surely better if its AUC is higher in
    all but the lowest fortieth of resamples of these rows.  It is then saved in
    the other's place, with its fill values.  Results of all runs are kept under
    ``model_path/challenges``.

    A ``model_path`` without models, by default a new one, starts with those trained on
    the table of borrowers.
    """
    model_path = model_path or fresh_dir(spark, "challenged-models")
    first_fills = BorrowerCleaner().fit(rename_columns(load_table(spark, folder, "borrowers")))
    for name, model in zip(("logistic", "forest"), scoring_models(spark, folder), strict=True):
        if not path_exists(spark, f"{model_path}/{name}"):
            save_model(with_fills(model, first_fills), f"{model_path}/{name}")

    lines = read_borrower_lines(load_table(spark, folder, "borrower_lines"), keep=("line_id",))
    rows = materialize(rename_columns(drop_index(lines)), "export-rows")
    train_rows, test_rows = split_train_test(rows, "line_id")
    train, _, _, fills = prepared_sides(train_rows, test_rows)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name, trainer in (("logistic", train_logistic), ("forest", train_forest)):
            saved = with_fills(load_model(f"{model_path}/{name}"), first_fills)
            new = with_fills(trainer(train), fills)
            scored = materialize(
                _scored(_scored(test_rows, saved, "p_saved"), new, "p_new").select(LABEL, "p_saved", "p_new"),
                "challenge-scores")
            both = scored.select(LABEL, F.expr("stack(2, 'saved', p_saved, 'new', p_new) as (side, p)"))
            auc = {r["side"]: r["auc"] for r in exact_auc(both, "p", LABEL, ("side",)).collect()}
            low, high = auc_gain_bounds(scored, "p_saved", "p_new", LABEL)
            better = low is not None and low > 0
            if better:
                save_model(new, f"{model_path}/{name}")
            results.append((name, scored.count(), auc.get("saved"), auc.get("new"), low, high, better))
    finally:
        train.unpersist()
    report = spark.createDataFrame(results, RESULT)
    report.write.mode("append").parquet(f"{model_path}/challenges")
    return report
