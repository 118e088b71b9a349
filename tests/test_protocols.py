"""Evaluation protocol, rebalancing laws and plan shape."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators import sampling
from riskframe.plans import application_reports, borrower_reports, decision_reports

EXPORT_DDL = (
    "line_id bigint, SeriousDlqin2yrs int, RevolvingUtilizationOfUnsecuredLines double, age int, "
    "`NumberOfTime30-59DaysPastDueNotWorse` int, DebtRatio double, MonthlyIncome int, "
    "NumberOfOpenCreditLinesAndLoans int, NumberOfTimes90DaysLate int, NumberRealEstateLoansOrLines int, "
    "`NumberOfTime60-89DaysPastDueNotWorse` int, NumberOfDependents int"
)


def _export_rows(spark, n=2000):
    rnd = random.Random(11)
    rows = [(i, 1 if rnd.random() < 0.1 else 0, rnd.random(), rnd.choice([None, rnd.randint(10, 90)]), 0,
             rnd.random(), rnd.choice([None, rnd.randint(0, 9000)]), 3, 0, 1, 0, rnd.choice([None, 1, 2]))
            for i in range(n)]
    return spark.createDataFrame(rows, EXPORT_DDL)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from([0, 1]), min_size=5, max_size=120))
def test_upsampling_leaves_negatives_alone(spark, labels):
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "row_id bigint, Target int")
    k = sampling.replication_factor(df)
    out = sampling.upsample_minority(df, k)
    counts = {r.row_id: r["count"] for r in out.groupBy("row_id").count().collect()}
    for i, y in enumerate(labels):
        assert counts[i] == (k + 1 if y == 1 else 1)
    assert out.count() == sampling.class_balance(df).first().rows_after


def test_no_python_in_plans(spark, sf001):
    jobs = [
        borrower_reports.clean_borrowers, borrower_reports.malformed_line_report, borrower_reports.table_diff,
        application_reports.validate_applications, application_reports.pending_reviews,
        decision_reports.latest_decision, decision_reports.label_features, decision_reports.lookup_decision,
    ]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_filters_reach_the_scan(spark, sf001):
    plan = borrower_reports.filter_class(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(serious_dlq_2yrs), EqualTo(serious_dlq_2yrs,1)]" in plan
    pruned = decision_reports.latest_decision(spark, sf001).select("application_id", F.col("reviews"))
    scan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<application_id:bigint,decided_at:timestamp,comments:string>" in scan
