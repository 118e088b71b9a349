"""Decision records, the log and reports over it."""

import datetime as dt

from pyspark.sql import functions as F

from riskframe.operators import decisions
from riskframe.plans.decision_reports import record_decisions_job
from riskframe.sources.decision_log import append_decisions, append_new_decisions, read_decision_log, read_quarantine

REVIEWS_DDL = "review_id bigint, application_id bigint, decided_at timestamp, comments string"
SCORED_DDL = ("submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>, "
              "lr string, rf string, lr_probability double, rf_probability double")
LOG_DDL = "id string, recordData array<string>, rf string, lr string, decision string, time string"
T0 = dt.datetime(2026, 1, 9, 1, 24, 0)
INPUTS = ["0.25", "45", "0", "0.3", "5000", "8", "0", "1", "0", "2"]


def _scored(spark):
    rows = [
        (1, 10, T0, INPUTS, "0.0", "0.0", 0.1, 0.2),
        (2, 10, T0 + dt.timedelta(hours=1), INPUTS[:9] + ["3"], "1.0", "0.0", 0.6, 0.3),
        (3, 10, T0 + dt.timedelta(hours=1), INPUTS[:9] + ["4"], "1.0", "1.0", 0.7, 0.8),
        (4, 11, T0, INPUTS, "0.0", "1.0", 0.2, 0.9),
    ]
    return spark.createDataFrame(rows, SCORED_DDL)


def _reviews(spark):
    # Made-up reviewer comments for the tests.
    rows = [(1, 10, T0, "approve"), (2, 10, T0 + dt.timedelta(days=200), ""), (3, 11, None, "hold"),
            (4, 12, T0, "unknown app"), (5, 11, T0, None)]
    return spark.createDataFrame(rows, REVIEWS_DDL)


def test_build_records(spark):
    out = {r.review_id: r for r in decisions.build_decisions(_reviews(spark), _scored(spark)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].submission_id == 3 and out[2].submission_id == 3
    assert out[1].recordData[-1] == "4" and (out[1].lr, out[1].rf) == ("1.0", "1.0")
    assert out[1].time == "Fri Jan 09 01:24:00 UTC 2026"
    assert out[1].decision_date == dt.date(2026, 1, 9)
    assert out[2].decision == ""
    assert out[3].decided_at is not None
    again = {r.review_id: r.id for r in decisions.build_decisions(_reviews(spark), _scored(spark)).collect()}
    assert again == {k: v.id for k, v in out.items()}
    assert len(set(again.values())) == 3


def test_log_appends_and_rerun(spark, scratch):
    records = decisions.build_decisions(_reviews(spark), _scored(spark)).where(F.col("review_id") != 3)
    log = f"{scratch}/log"
    append_decisions(records, log)
    append_decisions(records, log)
    assert read_decision_log(spark, log).count() == 4
    other = f"{scratch}/log2"
    append_new_decisions(records, other)
    append_new_decisions(records, other)
    assert read_decision_log(spark, other).count() == 2


def test_record_job_quarantines_and_is_rerunnable(spark, scratch):
    reviews, scored = _reviews(spark), _scored(spark)
    validated = scored.select("application_id", F.lit(True).alias("accepted"))
    for _ in range(2):
        record_decisions_job(reviews, validated, scored, f"{scratch}/log", f"{scratch}/q")
        log = read_decision_log(spark, f"{scratch}/log")
        assert sorted(r.review_id for r in log.collect()) == [1, 2, 3]
        kept_apart = {r.review_id: r.reason for r in read_quarantine(spark, f"{scratch}/q").collect()}
        assert kept_apart == {4: "unknown_application", 5: "comments required"}
        assert read_quarantine(spark, f"{scratch}/q").count() == 2


def test_each_review_is_in_the_log_or_once_in_the_quarantine(spark, scratch):
    # Reviews arrive in three runs, the last of them without the earlier ones; applications grow too.
    reviews, scored = _reviews(spark), _scored(spark)
    validated = scored.select("application_id", F.lit(True).alias("accepted"))
    none = scored.limit(0), validated.limit(0)
    runs = [(reviews.where("review_id <= 4"), *none), (reviews, *none), (reviews.where("review_id <> 5"), scored, validated)]
    for batch, known, status in runs:
        record_decisions_job(batch, status, known, f"{scratch}/log", f"{scratch}/q")
        recorded = [r.review_id for r in read_decision_log(spark, f"{scratch}/log").collect()]
        kept_apart = [r.review_id for r in read_quarantine(spark, f"{scratch}/q").collect()]
    assert (sorted(recorded), sorted(kept_apart)) == ([1, 2, 3], [4, 5])


def _legacy(spark):
    # Made-up legacy decision records for the tests.
    rows = [
        ("b", INPUTS, "0.0", "1.0", "x", "Thu Jan 02 16:25:22 CET 2025"),
        ("a", INPUTS, "1.0", "1.0", "y", "Thu Jan 02 15:25:22 UTC 2025"),
        ("c", INPUTS[:9], "0.0", "0.0", "", "Thu Jan 02 15:00:00 GMT 2025"),
        ("d", None, "0.0", "0.0", "z", "Wed Jul 02 17:00:00 CEST 2025"),
        ("d", None, "0.0", "0.0", "z", "Wed Jul 02 17:00:00 CEST 2025"),
        ("e", INPUTS + ["x"], "0.0", "0.0", "w", "Wed Jul 02 14:00:00 UTC 2025"),
    ]
    return spark.createDataFrame(rows, LOG_DDL)


def test_list_orders_by_instant_then_id(spark):
    out = [(r.seq, r.id) for r in decisions.list_decisions(_legacy(spark)).orderBy("seq").collect()]
    assert out == [(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "d")]


def test_lookup_and_labels(spark):
    log = _legacy(spark)
    ids = spark.createDataFrame([("c",), ("C",), ("zz",), ("d",)], "id string")
    out = {r.id: r for r in decisions.lookup_decision(log, ids).collect()}
    assert sorted(out) == ["c", "d"]
    assert out["c"].Dependents is None and out["c"].PastDue_60_89 == "0"
    assert out["d"].CreditUsage is None
    labels = decisions.label_features(log).collect()
    assert sorted({r.id for r in labels}) == ["a", "b"]
    first = [r for r in labels if r.id == "a" and r.position == 1][0]
    assert (first.feature, first.value) == ("CreditUsage", "0.25")


def test_legacy_import(spark):
    kept, quarantine = decisions.legacy_records(_legacy(spark))
    got = {r.id: r for r in kept.collect()}
    assert sorted(got) == ["a", "b"]
    assert got["b"].time == "Thu Jan 02 15:25:22 UTC 2025"
    assert got["b"].decided_at == got["a"].decided_at
    reasons = {r.id: r.reason for r in quarantine.collect()}
    assert reasons == {"c": "inputs_count", "d": "inputs_missing", "e": "inputs_count"}


def test_latest_decision_ties_to_larger_review(spark):
    rows = [(1, 10, T0, "a"), (2, 10, T0, "b"), (3, 10, None, "c"), (4, 11, T0, None)]
    out = decisions.latest_decision(spark.createDataFrame(rows, REVIEWS_DDL)).collect()
    assert [(r.application_id, r.review_id, r.reviews) for r in out] == [(10, 2, 2)]


def test_only_reviewed_applications_are_written_for_matching(spark):
    scored = _scored(spark)
    one = decisions.build_decisions(_reviews(spark), scored).first().application_id
    assert scored.where(F.col("application_id") != one).count() > 0
    kept = decisions.reviewed_submissions(_reviews(spark).where(F.col("application_id") == one), scored)
    assert [r.application_id for r in kept.collect()] == [one]
