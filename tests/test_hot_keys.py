"""One application holding a third of all rows: results stay exact."""

import datetime as dt
import random

from riskframe.operators import decisions

T0 = dt.datetime(2026, 5, 1)
SCORED_DDL = ("submission_id bigint, application_id bigint, submitted_at timestamp, inputs array<string>, "
              "lr string, rf string, lr_probability double, rf_probability double")
REVIEWS_DDL = "review_id bigint, application_id bigint, decided_at timestamp, comments string"


def _tables(spark, n_subs=900, n_reviews=600, hot=7):
    rnd = random.Random(3)
    subs = []
    for i in range(n_subs):
        app = hot if i % 3 == 0 else rnd.randint(100, 180)
        when = T0 + dt.timedelta(hours=rnd.randint(0, 20))  # many ties on submitted_at
        subs.append((i, app, when, [str(i)] * 10, "1.0" if i % 2 else "0.0", "0.0", 0.5, 0.4))
    reviews = []
    for j in range(n_reviews):
        app = hot if j % 3 == 0 else rnd.randint(100, 200)
        when = None if j % 50 == 0 else T0 + dt.timedelta(hours=rnd.randint(0, 30))
        comment = None if j % 40 == 0 else f"note {j % 5}"
        reviews.append((j, app, when, comment))
    return subs, reviews


def test_latest_submission_per_review_with_a_hot_application(spark):
    subs, reviews = _tables(spark)
    scored = spark.createDataFrame(subs, SCORED_DDL).repartition(6)
    got = {r.review_id: r.submission_id
           for r in decisions.build_decisions(spark.createDataFrame(reviews, REVIEWS_DDL), scored).collect()}
    latest = {}
    for s in subs:
        key = (s[2], s[0])
        if s[1] not in latest or key > latest[s[1]][0]:
            latest[s[1]] = (key, s[0])
    want = {r[0]: latest[r[1]][1] for r in reviews if r[3] is not None and r[1] in latest}
    assert got == want


def test_latest_review_and_queue_with_a_hot_application(spark):
    subs, reviews = _tables(spark)
    rv = spark.createDataFrame(reviews, REVIEWS_DDL).repartition(5)
    got = {r.application_id: (r.review_id, r.reviews) for r in decisions.latest_decision(rv).collect()}
    want = {}
    for r in reviews:
        if r[3] is None or r[2] is None:
            continue
        count = want.get(r[1], (None, 0, None))[1] + 1
        best = want.get(r[1], (None, 0, None))[2]
        if best is None or (r[2], r[0]) > best:
            best = (r[2], r[0])
        want[r[1]] = (best[1], count, best)
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    validated = spark.createDataFrame([(s[1], s[2], True) for s in subs],
                                      "application_id bigint, submitted_at timestamp, accepted boolean")
    queue = {r.application_id: r.submissions for r in decisions.pending_reviews(validated, rv).collect()}
    commented = {r[1] for r in reviews if r[3] is not None}
    expected = {}
    for s in subs:
        if s[1] not in commented:
            expected[s[1]] = expected.get(s[1], 0) + 1
    assert queue == expected
