"""Applications and reviews as streams of one job, against a plain search for each review."""

import datetime as dt
import os
import random

from riskframe.operators import models
from riskframe.operators.as_of import with_latest_before
from riskframe.plans.decision_reports import live_decision_log
from riskframe.schema import FEATURES
from riskframe.sources.tables import load_table
from riskframe.streaming import live_decisions
from riskframe.streaming.live_decisions import LiveDecisions
from tests.test_models import _borrowers
from tests.test_streaming import APPS_DDL, REVIEWS_DDL, _write

T0 = dt.datetime(2026, 3, 1)


def latest(review_time, application, submissions):
    seen = [(at, i) for i, a, at in submissions if a == application and review_time is not None and at <= review_time]
    return max(seen)[1] if seen else None


def test_latest_row_before_each_time(spark):
    rng = random.Random(3)
    hours = [rng.randrange(400) for _ in range(600)]
    submissions = [(i, None if i % 50 == 0 else i % 4, T0 + dt.timedelta(hours=h)) for i, h in enumerate(hours[:300])]
    reviews = [(i, i % 5, None if i % 40 == 0 else T0 + dt.timedelta(hours=h)) for i, h in enumerate(hours[300:])]
    found = with_latest_before(
        spark.createDataFrame(reviews, "review int, application int, decided timestamp"),
        spark.createDataFrame(submissions, "id int, application int, sent timestamp"),
        "application", "decided", "sent", "id").collect()
    want = {r: latest(at, a, submissions) for r, a, at in reviews}
    assert {r.review: r.latest.id for r in found} == {r: i for r, i in want.items() if i is not None}
    assert len(found) == len({r.review for r in found})


def test_log_does_not_depend_on_arrival(spark, scratch):
    # Made-up applications, some without an income, and reviews, some without comments or time.
    rng = random.Random(5)
    submissions = [(i, i % 6, T0 + dt.timedelta(hours=rng.randrange(90))) for i in range(60)]
    apps = [(*s, "0.25", "40", "0", "0.3", "" if s[0] % 9 == 0 else "5000", "8", "0", "1", "0", "2") for s in submissions]
    reviews = [(i, i % 8, None if i % 11 == 0 else T0 + dt.timedelta(hours=rng.randrange(90)),
                None if i % 7 == 0 else f" ok {i}") for i in range(50)]
    accepted = [s for s in submissions if s[0] % 9]
    want = {r: latest(at, a, accepted) for r, a, at, comments in reviews if comments is not None}
    want = {r: i for r, i in want.items() if i is not None}
    trained = _borrowers(spark, n=300)
    fitted = models.train_logistic(trained), models.train_forest(trained)
    for order in ("reviews first", "applications first"):
        folder = os.path.join(scratch, order.replace(" ", "-"))
        sources = {"apps": (apps, APPS_DDL), "reviews": (reviews, REVIEWS_DDL)}
        names = sorted(sources, reverse=order == "reviews first")

        def land(name, part, rows, sources=sources, folder=folder):
            table = spark.createDataFrame(rows, sources[name][1])
            _write(table, os.path.join(folder, name), f"{name}{part}")

        rng.shuffle(apps)
        rng.shuffle(reviews)
        os.makedirs(os.path.join(folder, names[1]))
        land(names[0], 1, sources[names[0]][0][:35])
        for step in range(3):
            if step == 1:
                land(names[1], 1, sources[names[1]][0])
            if step == 2:
                land(names[0], 2, sources[names[0]][0][25:])  # ten of them for the second time
            job = LiveDecisions(spark, (os.path.join(folder, "apps"), None), (os.path.join(folder, "reviews"), None),
                                os.path.join(folder, "work"), *fitted, max_files_per_trigger=1)
            job.run_available()
        log = job.log().collect()
        assert {r.review_id: r.submission_id for r in log} == want and len(log) == len(want)
        assert all(r.decision == f" ok {r.review_id}" and len(r.recordData) == len(FEATURES) for r in log)
        reasons = {r.review_id: r.reason for r in job.unrecorded().collect()}
        assert reasons == {
            r: "comments required" if c is None else "no_time" if at is None else "no_earlier_submission"
            for r, _, at, c in reviews if r not in want}
        assert sorted(r.submission_id for r in job.rejected().collect()) == [i for i in range(60) if i % 9 == 0]


def test_every_review_with_an_earlier_submission_is_recorded(spark, sf001):
    log = live_decision_log(spark, sf001).collect()
    reviews = {r.review_id: r for r in load_table(spark, sf001, "reviews").collect()}
    assert 0 < len(log) == len({r.review_id for r in log}) < len(reviews)
    assert all(r.decision == reviews[r.review_id].comments for r in log)


def test_reviews_are_matched_without_moving_answers(spark, scratch, monkeypatch):
    moved = []

    def watched(rows, others, *columns):
        moved.append(others.columns)
        return with_latest_before(rows, others, *columns)

    monkeypatch.setattr(live_decisions, "with_latest_before", watched)
    scored = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=i), i, 7, [f"{i}"], "1.0", "0.0", 0) for i in range(5)],
        f"{live_decisions._SUBMISSION}, batch_id bigint")
    reviews = spark.createDataFrame(
        [(1, 7, T0 + dt.timedelta(hours=2), "ok", 0)], f"{live_decisions._REVIEW}, batch_id bigint")
    match, = LiveDecisions(spark, None, None, scratch, None, None)._matches(reviews, scored).collect()
    assert (match.review_id, match.latest.submission_id, match.latest.inputs) == (1, 2, ["2"])
    assert moved == [["application_id", "submitted_at", "submission_id"]]
