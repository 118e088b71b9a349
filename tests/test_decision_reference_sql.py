"""Application and decision jobs compared with their reference SQL."""

import os

import pytest

from riskframe.plans import application_reports as app_jobs
from riskframe.plans import application_sql
from riskframe.plans import decision_reports as decision_jobs
from riskframe.plans import decision_sql
from tests.support import assert_same_rows

CASES = [
    (app_jobs.validate_applications, application_sql.VALIDATE_APPLICATIONS_SQL),
    (app_jobs.pending_reviews, application_sql.PENDING_REVIEWS_SQL),
    (app_jobs.unmatched_reviews, application_sql.UNMATCHED_REVIEWS_SQL),
    (app_jobs.rejection_counts_by_field, application_sql.REJECTION_COUNTS_BY_FIELD_SQL),
    (decision_jobs.validate_decisions, decision_sql.VALIDATE_DECISIONS_SQL),
    (decision_jobs.latest_decision, decision_sql.LATEST_DECISION_SQL),
    (decision_jobs.decision_counts_by_day, decision_sql.DECISION_COUNTS_BY_DAY_SQL),
    (decision_jobs.list_decisions, decision_sql.LIST_DECISIONS_SQL),
    (decision_jobs.lookup_decision, decision_sql.LOOKUP_DECISION_SQL),
    (decision_jobs.label_features, decision_sql.LABEL_FEATURES_SQL),
    (decision_jobs.import_legacy_decisions, decision_sql.IMPORT_LEGACY_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, reference):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), folder, reference)
