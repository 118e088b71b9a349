"""Streams: restarts neither lose nor repeat rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskframe.operators import models, validate
from riskframe.operators.decisions import newest_of
from riskframe.operators.scoring import score_validated
from riskframe.schema import FEATURES
from riskframe.streaming.decision_stream import DecisionStream
from riskframe.streaming.scoring_stream import ScoringStream
from tests.test_models import _borrowers

APPS_DDL = "submission_id bigint, application_id bigint, submitted_at timestamp, " + ", ".join(
    f"{f} string" for f in FEATURES)
REVIEWS_DDL = "review_id bigint, application_id bigint, decided_at timestamp, comments string"
T0 = dt.datetime(2026, 3, 1)


def _apps(spark, ids, bad=()):
    rows = []
    for i in ids:
        values = ["0.25", str(20 + i % 50), "0", "0.3", "" if i in bad else "5000", "8", "0", "1", "0", "2"]
        rows.append((i, 1000 + i % 7, T0 - dt.timedelta(hours=i % 5), *values))
    return spark.createDataFrame(rows, APPS_DDL)


def _write(df, folder, name):
    """Land one parquet file in the stream's source folder."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = [f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_scoring_stream_restart_and_copies(spark, scratch):
    train = _borrowers(spark, n=300)
    lr, rf = models.train_logistic(train), models.train_forest(train)
    source = os.path.join(scratch, "incoming")
    _write(_apps(spark, range(0, 40), bad={3}), source, "part1")
    stream = ScoringStream(spark, source, os.path.join(scratch, "work"), lr, rf, max_files_per_trigger=1)
    stream.run_available()
    # Redelivered copies of 10..19 and new submissions arrive after a restart.
    _write(_apps(spark, range(10, 60), bad={45}), source, "part2")
    stream = ScoringStream(spark, source, os.path.join(scratch, "work"), lr, rf, max_files_per_trigger=1)
    stream.run_available()
    stream.run_available()
    got = stream.results()
    assert got.count() == 58
    assert got.select("submission_id").distinct().count() == 58
    expected = score_validated(validate.validate_applications(_apps(spark, range(0, 60), bad={3, 45})), lr, rf)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert sorted(r.submission_id for r in stream.rejected().collect()) == [3, 45]


def test_decision_stream_matches_late_scored_applications(spark, scratch):
    scored_path = os.path.join(scratch, "scored")
    validated_path = os.path.join(scratch, "validated")
    scored_rows = [(1, 10, T0, ["x"] * 10, "0.0", "1.0", 0.1, 0.9)]
    ddl = ("submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>, "
           "lr string, rf string, lr_probability double, rf_probability double")
    spark.createDataFrame(scored_rows, ddl).write.parquet(scored_path)
    spark.createDataFrame([(10, True)], "application_id bigint, accepted boolean").write.parquet(validated_path)
    source = os.path.join(scratch, "reviews")
    # Made-up reviewer comments for the tests.
    first = [(1, 10, T0, "ok"), (2, 20, T0, "waits for its application"), (3, 10, T0, None)]
    _write(spark.createDataFrame(first, REVIEWS_DDL), source, "part1")
    stream = DecisionStream(spark, source, scored_path, validated_path, os.path.join(scratch, "work"))
    stream.run_available()
    assert [r.review_id for r in stream.log().collect()] == [1]
    assert [r.review_id for r in stream.unmatched().collect()] == [2]
    # Application 20 is scored later; the next batch of reviews finds it.
    spark.createDataFrame([(2, 20, T0, ["y"] * 10, "1.0", "1.0", 0.9, 0.9)], ddl).write.mode("append").parquet(
        scored_path)
    spark.createDataFrame([(20, True)], "application_id bigint, accepted boolean").write.mode("append").parquet(
        validated_path)
    _write(spark.createDataFrame([(4, 10, T0, "again")], REVIEWS_DDL), source, "part2")
    stream = DecisionStream(spark, source, scored_path, validated_path, os.path.join(scratch, "work"))
    stream.run_available()
    stream.run_available()
    log = stream.log()
    assert sorted(r.review_id for r in log.collect()) == [1, 2, 4]
    assert stream.unmatched().count() == 0
    assert [r.review_id for r in stream.rejected().collect()] == [3]
    assert log.where(F.col("review_id") == 2).first().submission_id == 2


def test_only_the_latest_submission_of_each_application_moves_on(spark):
    scored = spark.createDataFrame(
        [(i, i % 3, None if i % 3 == 2 else T0 + dt.timedelta(hours=i // 6), [f"{i}"]) for i in range(30)],
        "submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>")
    asked = spark.createDataFrame([(0,), (2,), (9,)], "application_id bigint")
    assert sorted((r.submission_id, r.inputs) for r in newest_of(scored, asked).collect()) == [(27, ["27"]), (29, ["29"])]
