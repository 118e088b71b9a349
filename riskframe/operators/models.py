"""The two distress models: an elastic-net logistic regression and a random forest.

Both are ``pyspark.ml`` pipelines of feature packing, label indexing (class 1.0 is
always distress) and the classifier, so a saved model carries its own preparation.  Scoring keeps each model's class and
distress probability under its own column names and drops the ML columns, so
the two models can be applied one after the other in a single projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.features import assemble_features, feature_assembler
from riskframe.schema import FEATURES, LABEL

# Settings of the regression.
LOGISTIC_SETTINGS = dict(
    maxIter=20, regParam=0.001, elasticNetParam=0.001, standardization=True, tol=1e-10,
    threshold=0.45, fitIntercept=True, family="binomial", aggregationDepth=2,
)

# Settings of the forest; "auto" means ceil(sqrt(10)) = 4 features per split.
FOREST_SETTINGS = dict(
    numTrees=20, maxDepth=3, impurity="gini", maxBins=32, featureSubsetStrategy="auto",
    seed=1225, bootstrap=True, subsamplingRate=1.0, minInstancesPerNode=1, minInfoGain=0.0,
)

LOGISTIC_THRESHOLD = LOGISTIC_SETTINGS["threshold"]
FOREST_THRESHOLD = 0.5

_ML_COLUMNS = ["features", "label", "rawPrediction", "probability", "prediction"]


# What the models know of their label: class 1.0 is distress.
_CLASSES = ["0", "1"]
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "name": "label", "vals": _CLASSES}}


def forest_partitions(rows: int) -> int:
    """In how many parts a forest is trained: small ones up to 64, then as many as keep a part to a million rows."""
    return max(1, min(64, -(-rows // 25_000)), -(-rows // 1_000_000))


@contextmanager
def training_rows(train: DataFrame, partitions: int | None = None) -> Iterator[DataFrame]:
    """The rows of a clean (rebalanced) table as ``label`` and ``features``, kept while models are fitted on them.

    Bootstrap samples are drawn per partition, so the rows are first dealt into
    ``partitions`` by their own values and sorted: the same table, seed and
    number of partitions then give the same forest, however the input was
    stored and whatever cluster it runs on.  By default the number follows from
    the table's rows alone.  A table stored in a few large parts is so fitted by the
    whole cluster, too.

    Only label 1 means distress.  Exports can hold other numbers than 0 and 1;
    those count as no distress, as in rebalancing and in the AUC.  Both classes must be present.
    """
    rows, distressed = train.agg(F.count("*"), F.count(F.when(F.col(LABEL) == 1, 1))).first()
    if distressed in (0, rows):
        raise ValueError("training needs both classes of Target")
    columns = [LABEL, *FEATURES]
    dealt = train.select(*columns).repartition(partitions or forest_partitions(rows), *columns)
    kept = dealt.sortWithinPartitions(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    # A feature that is not a number is as much an error as a missing one.
    numbers = kept.select(LABEL, *[F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in FEATURES])
    try:
        yield assemble_features(numbers).select(
            (F.col(LABEL) == 1).cast("double").alias("label", metadata=_LABEL_METADATA),
            array_to_vector("features").alias("features"))
    finally:
        kept.unpersist()


def _with_preparation(fitted: Model) -> PipelineModel:
    """A fitted classifier behind the steps that make its input from a clean table."""
    indexer = StringIndexerModel.from_labels(_CLASSES, inputCol=LABEL, outputCol="label", handleInvalid="error")
    return PipelineModel([feature_assembler(), indexer, fitted])


def fit_logistic(rows: DataFrame, **overrides) -> PipelineModel:
    """Fit the regression on ``training_rows``."""
    settings = {**LOGISTIC_SETTINGS, **overrides}
    return _with_preparation(LogisticRegression(featuresCol="features", labelCol="label", **settings).fit(rows))


def fit_forest(rows: DataFrame, **overrides) -> PipelineModel:
    """Fit the forest on ``training_rows``."""
    settings = {**FOREST_SETTINGS, **overrides}
    return _with_preparation(RandomForestClassifier(featuresCol="features", labelCol="label", **settings).fit(rows))


def train_logistic(train: DataFrame, **overrides) -> PipelineModel:
    """Fit the regression alone on a clean (rebalanced) table."""
    with training_rows(train) as rows:
        return fit_logistic(rows, **overrides)


def train_forest(train: DataFrame, partitions: int | None = None, **overrides) -> PipelineModel:
    """Fit the forest alone on a clean (rebalanced) table, dealt into ``partitions``."""
    with training_rows(train, partitions) as rows:
        return fit_forest(rows, **overrides)


def score_with(model: PipelineModel, df: DataFrame, name: str, threshold: float) -> DataFrame:
    """Add ``<name>_probability`` (of distress) and ``<name>_prediction``
    (1.0 when the probability exceeds ``threshold``)."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    added = [c for c in _ML_COLUMNS if c in scored.columns and c not in df.columns]
    return (
        scored.withColumn(f"{name}_probability", prob)
        .withColumn(f"{name}_prediction",
                    F.when(F.col(f"{name}_probability") > threshold, 1.0).otherwise(0.0))
        .drop(*added)
    )


def score_both(logistic: PipelineModel, forest: PipelineModel, df: DataFrame) -> DataFrame:
    """Both models' probabilities and classes, one projection, no shuffle."""
    out = score_with(logistic, df, "lr", LOGISTIC_THRESHOLD)
    return score_with(forest, out, "rf", FOREST_THRESHOLD)


def logistic_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient) for the ten features and the intercept."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return list(zip(FEATURES, [float(c) for c in coefs])) + [("intercept", float(lr.intercept))]


def forest_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance); importances add up to 1."""
    rf = model.stages[-1]
    imp = rf.featureImportances.toArray().tolist()
    return list(zip(FEATURES, [float(v) for v in imp]))


def features_per_split(strategy: str, num_features: int, num_trees: int) -> int:
    """Number of candidate features per split a forest strategy means."""
    if strategy == "auto":
        strategy = "sqrt" if num_trees > 1 else "all"
    if strategy == "all":
        return num_features
    if strategy == "sqrt":
        return int(math.ceil(math.sqrt(num_features)))
    if strategy == "log2":
        return max(1, int(math.ceil(math.log2(num_features))))
    if strategy == "onethird":
        return max(1, int(math.ceil(num_features / 3.0)))
    value = float(strategy)
    return int(value) if value >= 1 else int(math.ceil(value * num_features))


def model_settings(logistic: PipelineModel, forest: PipelineModel) -> list[tuple[str, str, str]]:
    """(model, setting, value) text triples read from fitted or loaded pipelines."""
    lr = logistic.stages[-1]
    rf = forest.stages[-1]

    def text(v) -> str:
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float) and v.is_integer() and abs(v) >= 1:
            return str(int(v))
        return str(v)

    def order(model: PipelineModel) -> str:
        return ",".join(model.stages[0].getInputCols())

    rows = [
        ("logistic", "max_iterations", text(lr.getOrDefault("maxIter"))),
        ("logistic", "reg_strength", text(lr.getOrDefault("regParam"))),
        ("logistic", "elastic_net_mix", text(lr.getOrDefault("elasticNetParam"))),
        ("logistic", "threshold", text(lr.getOrDefault("threshold"))),
        ("logistic", "fit_intercept", text(lr.getOrDefault("fitIntercept"))),
        ("logistic", "standardize", text(lr.getOrDefault("standardization"))),
        ("logistic", "feature_order", order(logistic)),
        ("forest", "trees", text(rf.getNumTrees)),
        ("forest", "max_depth", text(rf.getOrDefault("maxDepth"))),
        ("forest", "impurity", text(rf.getOrDefault("impurity"))),
        ("forest", "max_bins", text(rf.getOrDefault("maxBins"))),
        ("forest", "seed", text(rf.getOrDefault("seed"))),
        ("forest", "features_per_split",
         text(features_per_split(rf.getOrDefault("featureSubsetStrategy"), rf.numFeatures, rf.getNumTrees))),
        ("forest", "feature_order", order(forest)),
    ]
    return rows
