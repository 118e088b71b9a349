"""The forest's reasons against their definition, and the corrected probabilities."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import calibrate
from riskframe.operators.forest_reasons import forest_decline_reasons, forest_leaves
from riskframe.operators.models import forest_partitions, train_forest
from riskframe.plans import application_reports as apps
from riskframe.schema import FEATURES


@pytest.fixture(scope="module")
def forest(spark):
    # Made-up borrowers: five of the ten features vary, and three matter, in ways that depend on each other.
    rng = np.random.default_rng(6)
    values = rng.integers(0, 20, size=(1500, len(FEATURES)))
    values[:, 5:] = 3
    distress = (values[:, 0] > 12) ^ ((values[:, 1] > 8) & (values[:, 2] > 5)) ^ (rng.random(1500) < 0.1)
    rows = [(int(d), *map(float, v)) for d, v in zip(distress, values, strict=True)]
    schema = "Target int, " + ", ".join(f"`{f}` double" for f in FEATURES)
    return train_forest(spark.createDataFrame(rows, schema), numTrees=4, maxDepth=4)


def expected(forest, known: dict[int, float]) -> float:
    """The forest's mean probability over the training rows, each tree followed down from its root."""

    def below(node) -> float:
        if node.subtreeDepth() == 0:
            stats = list(node.impurityStats().stats())
            return stats[1] / sum(stats)
        feature, children = node.split().featureIndex(), (node.leftChild(), node.rightChild())
        if feature in known:
            return below(children[known[feature] > node.split().threshold()])
        rows = [sum(child.impurityStats().stats()) for child in children]
        return sum(n * below(child) for n, child in zip(rows, children, strict=True)) / sum(rows)

    trees = forest.stages[-1].trees
    return sum(below(tree._java_obj.rootNode()) for tree in trees) / len(trees)


def test_effects_are_means_over_all_orders(spark, forest):
    used = sorted({feature for leaf in forest_leaves(forest) for feature in leaf.features})
    assert 3 <= len(used) <= 5
    rows = [(1, 9, 0.0, *map(float, range(10))), (2, 9, 0.0, *[15.0] * 10), (3, 9, 0.0, *[15.0] * 10)]
    schema = "submission_id long, application_id long, rf_probability double, " + ", ".join(f"`{f}` double" for f in FEATURES)
    found = {}
    for r in forest_decline_reasons(spark.createDataFrame(rows, schema), forest).collect():
        found.setdefault(r.submission_id, {})[r.feature] = r
    assert [found[2][f].effect for f in FEATURES] == [found[3][f].effect for f in FEATURES]
    for submission_id, _, _, *values in rows[:2]:
        whole = expected(forest, dict(enumerate(values)))
        effects = found[submission_id]
        assert math.isclose(effects[FEATURES[0]].base + sum(e.effect for e in effects.values()), whole, abs_tol=1e-9)
        assert math.isclose(effects[FEATURES[0]].base, expected(forest, {}), abs_tol=1e-12)
        worth = {}

        def value(known: frozenset, values=values, worth=worth) -> float:
            if known not in worth:
                worth[known] = expected(forest, {i: values[i] for i in known})
            return worth[known]

        orders = list(permutations(used))
        for feature in used:
            gains = (value(frozenset(o[: o.index(feature) + 1])) - value(frozenset(o[: o.index(feature)])) for o in orders)
            assert math.isclose(sum(gains) / len(orders), effects[FEATURES[feature]].effect, abs_tol=1e-9)
        for feature in set(range(10)) - set(used):
            assert effects[FEATURES[feature]].effect == 0


def test_forest_reasons_add_up_for_applications(spark, sf001):
    reasons = apps.forest_decline_reasons(spark, sf001)
    sums = reasons.groupBy("submission_id").agg(
        F.count("*").alias("features"), (F.first("base") + F.sum("effect") - F.first("rf_probability")).alias("gap")).collect()
    flagged = apps.predict_forest(spark, sf001).where("rf = '1.0'").count()
    assert len(sums) == flagged > 0
    assert all(r.features == 10 and abs(r.gap) < 1e-9 for r in sums)


def test_correction_never_goes_down_and_errs_least(spark):
    # Made-up scores: distress is rarer than they say, and some are out of order.
    rows = [(i / 10, int(j < n)) for i, n in enumerate([0, 2, 1, 1, 3, 2, 6, 5, 9, 9]) for j in range(10)]
    table = spark.createDataFrame(rows, "p double, Target int")
    correction = calibrate.fit_correction(table, "p")
    found = calibrate.correct(table.select("p").distinct(), correction, "p", "true_p").orderBy("p").collect()
    pooled = [0, 4 / 30, 4 / 30, 4 / 30, 0.25, 0.25, 0.55, 0.55, 0.9, 0.9]
    assert [r.true_p for r in found] == pytest.approx(pooled)


def test_applications_are_corrected_downwards(spark, sf001):
    rows = apps.calibrated_probability(spark, sf001).collect()
    assert len(rows) == apps.distress_probability(spark, sf001).count()
    for model in ("lr", "rf"):
        pairs = sorted((r[f"{model}_probability"], r[f"{model}_calibrated"]) for r in rows)
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:], strict=False))
        assert 0 <= pairs[0][1] and pairs[-1][1] <= 1
        assert sum(p[1] for p in pairs) < sum(p[0] for p in pairs)


def test_forest_parts_follow_the_rows():
    assert [forest_partitions(n) for n in (0, 1, 190_000, 2_000_000, 10**11)] == [1, 1, 8, 64, 100_000]
