"""Laws of the jobs whose values depend on fitted models, on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators import clean
from riskframe.plans import application_reports as apps
from riskframe.plans import borrower_reports
from riskframe.schema import FEATURES
from riskframe.sources.tables import load_table


def test_feature_quantiles_are_observed_values_near_their_rank(spark, sf001):
    rows = clean.clean_borrowers(load_table(spark, sf001, "borrowers")).collect()
    got = borrower_reports.feature_quantiles(spark, sf001).collect()
    assert len(got) == len(FEATURES) * 7
    for r in got:
        values = sorted(row[r.column_name] for row in rows)
        n = len(values)
        target = math.ceil(r.level * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, (r.column_name, r.level)
        assert min(abs(i - target) for i in ranks) <= math.ceil(0.001 * n)
    by_feature = {}
    for r in sorted(got, key=lambda r: r.level):
        by_feature.setdefault(r.column_name, []).append(r.value)
    assert all(v == sorted(v) for v in by_feature.values())


def test_scores_follow_their_thresholds(spark, sf001):
    scored = apps.scored_applications(spark, sf001)
    accepted = apps.validate_applications(spark, sf001).where("accepted").count()
    assert scored.count() == accepted == scored.select("submission_id").distinct().count()
    assert scored.where(((F.col("lr_probability") > 0.45) != (F.col("lr") == "1.0"))
                        | ((F.col("rf_probability") > 0.5) != (F.col("rf") == "1.0"))).count() == 0
    assert scored.where(~F.col("lr_probability").between(0, 1) | ~F.col("rf_probability").between(0, 1)).count() == 0
    same_inputs = scored.groupBy("inputs").agg(F.countDistinct("lr", "rf", "lr_probability", "rf_probability")
                                               .alias("outcomes"))
    assert same_inputs.where("outcomes > 1").count() == 0
    agreement = apps.model_agreement(spark, sf001).collect()
    assert sum(r.submissions for r in agreement) == accepted
    daily = apps.daily_flag_rates(spark, sf001).collect()
    assert sum(r.submissions for r in daily) == accepted
    assert all(r.both_flagged <= min(r.lr_flagged, r.rf_flagged) <= r.submissions for r in daily)
