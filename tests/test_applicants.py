"""Reasons for refusals, altered resubmissions, scoring of a new export and tuning."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskframe.operators import applicants
from riskframe.plans import application_reports as apps
from riskframe.plans import borrower_reports
from riskframe.schema import FEATURES


def test_largest_effects_first_and_ties_by_feature_order(spark):
    row = spark.range(1).select(F.col("id").alias("submission_id"), F.lit(5).alias("application_id"),
                                *[F.lit(i).alias(f) for i, f in enumerate(FEATURES)])
    means = dict.fromkeys(FEATURES, 1.0)
    # Effects are coefficient * (place - 1): 2 for three features, 1 for one, none above 0 for the others.
    coefficients = dict.fromkeys(FEATURES, -1.0) | {
        FEATURES[0]: 0.5, FEATURES[2]: 2.0, FEATURES[3]: 1.0, FEATURES[5]: 0.5, FEATURES[9]: 0.125}
    got = applicants.decline_reasons(row, coefficients, means, top=4).orderBy("rank").collect()
    assert [(r["rank"], r.feature, r.effect) for r in got] == [
        (1, FEATURES[2], 2.0), (2, FEATURES[3], 2.0), (3, FEATURES[5], 2.0), (4, FEATURES[9], 1.0)]
    assert got[0].value == 2.0


def test_changes_between_resubmissions_of_a_hot_application(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        application = 1 if i % 3 == 0 else rnd.randint(2, 60)
        when = dt.datetime(2026, 5, 1) + dt.timedelta(hours=rnd.randint(0, 9))
        rows.append((i, application, when, str(float(rnd.randint(0, 1))), "0.0", *[rnd.randint(0, 1) * (k < 2) for k in range(10)]))
    table = spark.createDataFrame(rows, "submission_id bigint, application_id bigint, submitted_at timestamp, lr string, "
                                        "rf string, " + ", ".join(f"{f} int" for f in FEATURES)).repartition(5)
    want, last = set(), {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if (p := last.get(r[1])) and p[5:] != r[5:]:
            want.add((r[0], p[0], tuple(f for f, a, b in zip(FEATURES, p[5:], r[5:]) if a != b), p[3], r[3]))
        last[r[1]] = r
    for block_rows in (1, 7, 10_000):
        got = applicants.resubmission_changes(table, block_rows).collect()
        assert len(got) == len(want)
        assert {(r.submission_id, r.previous_submission_id, tuple(r.changed), r.lr_before, r.lr_after) for r in got} == want


def test_jobs_on_applications(spark, sf001):
    flagged = {r.submission_id for r in apps.predict_logistic(spark, sf001).where("lr = '1.0'").collect()}
    reasons = apps.decline_reasons(spark, sf001).collect()
    assert {r.submission_id for r in reasons} <= flagged
    assert all(1 <= r["rank"] <= 4 and r.effect > 0 for r in reasons)
    accepted = {r.submission_id for r in apps.predict_forest(spark, sf001).collect()}
    changes = apps.resubmission_changes(spark, sf001).collect()
    assert {i for r in changes for i in (r.submission_id, r.previous_submission_id)} <= accepted
    assert len({r.submission_id for r in changes}) == len(changes)


def test_new_export_takes_the_training_fills(spark, sf001, tmp_path):
    fills = borrower_reports.cleaning_fill_values(spark, sf001).first()
    borrowers = spark.read.parquet(f"{sf001}/borrowers.parquet")
    borrowers.write.parquet(f"{tmp_path}/borrowers.parquet")
    lines = ["7,0,0.5,NA,0,0.1,NA,1,0,0,0,NA", "7,1,0.5,NA,0,0.1,NA,1,0,0,0,NA", "8,5,0.5,30,0,0.1,10,1,0,0,0,2", "9,x,0.5,30,0,0.1,10,1,0,0,0,2"]
    spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").write.parquet(f"{tmp_path}/borrower_lines.parquet")
    got = {r.line_id: r for r in apps.score_export(spark, str(tmp_path)).collect()}
    assert sorted(got) == [0, 1, 2]
    assert (got[0].record_no, got[0].Age, got[0].MonthlyIncome, got[0].Dependents) == (7, *fills)
    assert got[0][1:] == got[1][1:]  # the label makes no difference
    assert (got[2].Age, got[2].MonthlyIncome, got[2].Dependents) == (30, 10, 2)
