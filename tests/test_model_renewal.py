"""Jobs that follow models and applications over time, against plain versions of what they compute."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.change_points import change_days
from riskframe.operators.regression_fills import fill_from_features
from riskframe.operators.resampling import auc_gain_bounds
from riskframe.plans import application_reports as apps
from riskframe.plans import borrower_reports as borrowers
from riskframe.plans import decision_reports as decisions
from riskframe.plans.model_renewal import challenge_models
from riskframe.schema import FEATURES
from riskframe.sources.tables import load_table
from tests.support import copy_with_odd_labels


def test_change_day_counts_all_pairs(spark):
    rng = np.random.default_rng(5)
    days = rng.integers(1, 15, 400)
    table = {"steady": rng.integers(0, 6, 400), "moved": rng.integers(0, 6, 400) + 3 * (days >= 9)}
    rows = [(int(d), int(a), int(b)) for d, a, b in zip(days, *table.values(), strict=True)]
    found = {r.column_name: r for r in change_days(
        spark.createDataFrame(rows, "day int, steady int, moved int"), "day", list(table)).collect()}
    for name, values in table.items():
        balance = {
            int(d): int(np.sign(values[days >= d][:, None] - values[days < d][None, :]).sum()) for d in np.unique(days)[1:]}
        day = min(balance, key=lambda d: (-abs(balance[d]), d))
        before, since = int((days < day).sum()), int((days >= day).sum())
        r = found[name]
        assert (r.change_day, r.rows_before, r.rows_since) == (day, before, since)
        assert math.isclose(r["shift"], balance[day] / (before * since))
        assert math.isclose(r.p_value, min(1, 2 * math.exp(-6 * balance[day] ** 2 / (400**3 + 400**2))))
    assert found["moved"].change_day == 9 and found["moved"].p_value < 0.001 < found["steady"].p_value
    one_day = spark.createDataFrame([(1, 2, 3), (1, 4, 5)], "day int, steady int, moved int")
    assert change_days(one_day, "day", list(table)).count() == 0


def test_change_days_of_applications(spark, sf001):
    rows = apps.application_change_day(spark, sf001).collect()
    assert {r.column_name for r in rows} == set(FEATURES)
    assert len({r.rows_before + r.rows_since for r in rows}) == 1


def auc(scores: np.ndarray, positive: np.ndarray) -> float:
    return ((np.sign(scores[positive][:, None] - scores[~positive][None, :]) + 1) / 2).mean()


def test_gain_bounds_agree_with_drawing_rows(spark):
    rng = np.random.default_rng(8)
    positive = rng.random(300) < 0.3
    old = np.round(positive + rng.normal(size=300) * 2, 0)  # many ties
    new = np.round(positive + rng.normal(size=300), 1)
    gains = []
    for _ in range(3000):
        drawn = rng.integers(0, 300, 300)
        gains.append(auc(new[drawn], positive[drawn]) - auc(old[drawn], positive[drawn]))
    want = np.percentile(gains, [2.5, 97.5])
    rows = [(int(p), float(a), float(b)) for p, a, b in zip(positive, old, new, strict=True)]
    table = spark.createDataFrame(rows, "Target int, old double, new double")
    found = auc_gain_bounds(table, "old", "new", "Target")
    assert np.abs(np.array(found) - want).max() < 0.1 * (want[1] - want[0])
    assert auc_gain_bounds(table.repartition(3), "old", "new", "Target") == pytest.approx(found)
    assert auc_gain_bounds(table, "old", "old", "Target") == pytest.approx((0, 0))
    assert auc_gain_bounds(table.where("Target = 1"), "old", "new", "Target") == (None, None)


def test_only_better_models_replace_saved_ones(spark, sf01, scratch):
    first = {r.model: r for r in challenge_models(spark, sf01, f"{scratch}/models").collect()}
    assert set(first) == {"logistic", "forest"}
    assert all(r.replaced == (r.low > 0) and r.low <= r.high for r in first.values())
    second = {r.model: r for r in challenge_models(spark, sf01, f"{scratch}/models").collect()}
    for name, r in second.items():
        assert not r.replaced
        assert r.auc_saved == pytest.approx(first[name].auc_new if first[name].replaced else first[name].auc_saved)
    assert spark.read.parquet(f"{scratch}/models/challenges").count() == 4


def test_models_are_challenged_by_exports_with_odd_labels(spark, sf001, scratch):
    found = challenge_models(spark, copy_with_odd_labels(spark, sf001, scratch), f"{scratch}/models").collect()
    assert {r.model for r in found} == {"logistic", "forest"}
    assert all(0 <= r.auc_new <= 1 for r in found)


def test_fills_agree_with_regressions_on_the_result(spark):
    # Made-up borrowers whose features depend on each other, with gaps in three of them.
    rng = np.random.default_rng(4)
    values = rng.normal(size=(600, 10)) @ (np.eye(10) + rng.normal(size=(10, 10)) / 4) + 50
    gaps = np.zeros(values.shape, dtype=bool)
    gaps[:, [1, 4, 9]] = rng.random((600, 3)) < 0.2
    rows = [(i, *[(None if i % 2 else math.nan) if g else float(v) for v, g in zip(*row, strict=True)])
            for i, row in enumerate(zip(values, gaps, strict=True))]
    table = spark.createDataFrame(rows, "row_id long, " + ", ".join(f"`{f}` double" for f in FEATURES))
    filled = np.array([list(r)[1:] for r in fill_from_features(table, ["row_id"]).orderBy("row_id").collect()])
    assert np.array_equal(filled[~gaps], values[~gaps])
    for c in (1, 4, 9):
        known = ~gaps[:, c]
        inputs = np.column_stack([np.ones(600), np.delete(filled, c, axis=1)])
        weights = np.linalg.lstsq(inputs[known], filled[known, c], rcond=None)[0]
        predicted = np.clip(inputs[~known] @ weights, values[known, c].min(), values[known, c].max())
        assert np.abs(predicted - filled[~known, c]).max() < 1e-5
    # Nearer to the values taken out than their mean is.
    assert np.abs(filled - values)[gaps].mean() < 0.8 * np.abs(values.mean(axis=0) - values)[gaps].mean()
    with pytest.raises(ValueError, match="Age"):
        fill_from_features(table.withColumn("Age", F.lit(None).cast("double")), ["row_id"])
    assert fill_from_features(table.limit(0), ["row_id"]).count() == 0


def test_every_borrower_is_filled(spark, sf01):
    filled = borrowers.impute_from_features(spark, sf01)
    assert filled.count() == load_table(spark, sf01, "borrowers").count()
    assert filled.where(" or ".join(f"`{f}` is null or isnan(`{f}`)" for f in FEATURES)).count() == 0


def test_past_decisions_are_scored_again(spark, sf001):
    rows = decisions.rescore_decision_log(spark, sf001).collect()
    assert 0 < len(rows) == len({r.id for r in rows}) <= decisions.import_legacy_decisions(spark, sf001).count()
    assert all(r.changed == ((r.lr_now, r.rf_now) != (r.lr_then, r.rf_then)) for r in rows)
    assert {r.lr_now for r in rows} | {r.rf_now for r in rows} <= {"0.0", "1.0"}
