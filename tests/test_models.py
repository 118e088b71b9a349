"""Models, exact AUC and scoring plans."""

import os
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import features, models
from riskframe.schema import FEATURES

CLEAN_DDL = ", ".join(["row_id bigint", "Target int"] + [
    f"{f} double" if f in ("CreditUsage", "DebtRatio") else f"{f} int" for f in FEATURES])


def _borrowers(spark, n=600, positive_share=0.2, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        target = 1 if rnd.random() < positive_share else 0
        late = rnd.randint(0, 3) + (2 if target else 0)
        rows.append((i, target, rnd.random() + 0.4 * target, rnd.randint(21, 80) - 10 * target, late,
                     rnd.random(), rnd.randint(1000, 9000), rnd.randint(1, 12), late // 2, rnd.randint(0, 3),
                     late // 3, rnd.randint(0, 4)))
    return spark.createDataFrame(rows, CLEAN_DDL)


def brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_class_one_means_distress_when_positives_dominate(spark):
    df = _borrowers(spark, positive_share=0.8, seed=3)
    assert features.index_label(df).where("Target = 1").select("label").distinct().first().label == 0.0
    lr = models.train_logistic(df)
    scored = models.score_with(lr, df, "lr", 0.45)
    by_class = {r.Target: r.p for r in scored.groupBy("Target").agg(F.avg("lr_probability").alias("p")).collect()}
    assert by_class[1] > by_class[0]


def test_scoring_plan_has_no_exchange_and_no_python(spark):
    df = _borrowers(spark, n=100)
    lr, rf = models.train_logistic(df), models.train_forest(df)
    plan = models.score_both(lr, rf, df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_assemble_features_rejects_nulls(spark):
    df = _borrowers(spark, n=5).withColumn("Age", F.when(F.col("row_id") == 2, None).otherwise(F.col("Age")))
    with pytest.raises(Exception, match="feature is null"):
        features.assemble_features(df).collect()


def test_rows_stored_in_one_part_are_dealt_for_fitting(spark):
    df = _borrowers(spark).crossJoin(spark.range(100)).drop("id").coalesce(1)
    with models.training_rows(df) as rows:
        assert rows.rdd.getNumPartitions() == 3
        assert rows.count() == df.count()
        shared = models.fit_logistic(rows), models.fit_forest(rows)
    alone = models.train_logistic(df), models.train_forest(df)
    assert dict(models.logistic_coefficients(shared[0])) == pytest.approx(dict(models.logistic_coefficients(alone[0])))
    assert dict(models.forest_importances(shared[1])) == pytest.approx(dict(models.forest_importances(alone[1])))


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_training_rejects_missing_features(spark, gap):
    df = _borrowers(spark, n=50).withColumn("DebtRatio", F.when(F.col("row_id") == 2, F.lit(gap)).otherwise(F.col("DebtRatio")))
    with pytest.raises(Exception, match="feature is null"):
        models.train_logistic(df)


def test_training_needs_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        models.train_forest(_borrowers(spark, n=50).where("Target = 0"))
