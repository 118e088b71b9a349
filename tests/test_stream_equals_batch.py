"""The streams end where the batch jobs do, on the smallest tables."""

from riskframe.plans import application_reports, decision_reports


def _stable(log, undated):
    """Records whose review has a decision time: a review without one takes
    the job's run time, which differs between the two jobs."""
    return log.join(undated, "review_id", "left_anti")


def test_decision_stream_log_equals_batch_log(spark, sf001):
    batch = decision_reports.record_decisions(spark, sf001)
    stream = decision_reports.stream_record_decisions(spark, sf001)
    undated = spark.read.parquet(f"{sf001}/reviews.parquet").where("decided_at is null").select("review_id")
    b, s = _stable(batch, undated), _stable(stream, undated)
    assert batch.count() == stream.count()
    assert b.exceptAll(s).count() == 0 and s.exceptAll(b).count() == 0
    assert stream.select("review_id").distinct().count() == stream.count()


def test_scoring_stream_equals_batch_scoring(spark, sf001):
    batch = application_reports.score_applications(spark, sf001)
    stream = application_reports.score_stream(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    assert stream.select("submission_id").distinct().count() == stream.count()
