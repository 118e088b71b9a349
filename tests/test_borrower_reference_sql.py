"""Borrower jobs compared with their reference SQL on the sf0.01 tables."""

import os

import pytest

from riskframe.plans import borrower_reports as jobs
from riskframe.plans import borrower_sql as sql
from tests.support import assert_same_rows

CASES = [
    (jobs.mean_valid_age, sql.MEAN_VALID_AGE_SQL),
    (jobs.mean_income, sql.MEAN_INCOME_SQL),
    (jobs.median_dependents, sql.MEDIAN_DEPENDENTS_SQL),
    (jobs.cleaning_fill_values, sql.CLEANING_FILL_VALUES_SQL),
    (jobs.rename_columns, sql.RENAME_COLUMNS_SQL),
    (jobs.impute_age, sql.IMPUTE_AGE_SQL),
    (jobs.impute_income, sql.IMPUTE_INCOME_SQL),
    (jobs.impute_dependents, sql.IMPUTE_DEPENDENTS_SQL),
    (jobs.fill_zero, sql.FILL_ZERO_SQL),
    (jobs.clean_borrowers, sql.CLEAN_BORROWERS_SQL),
    (jobs.impute_mean_all, sql.IMPUTE_MEAN_ALL_SQL),
    (jobs.income_by_age_band, sql.INCOME_BY_AGE_BAND_SQL),
    (jobs.profile_clean_borrowers, sql.PROFILE_CLEAN_BORROWERS_SQL),
    (jobs.profile_columns, sql.PROFILE_COLUMNS_SQL),
    (jobs.filter_class, sql.FILTER_CLASS_SQL),
    (jobs.write_csv, sql.WRITE_CSV_SQL),
    (jobs.missing_value_counts, sql.MISSING_VALUE_COUNTS_SQL),
    (jobs.assemble_features, sql.ASSEMBLE_FEATURES_SQL),
    (jobs.index_label, sql.INDEX_LABEL_SQL),
    (jobs.class_balance, sql.CLASS_BALANCE_SQL),
    (jobs.upsample_minority, sql.UPSAMPLE_MINORITY_SQL),
    (jobs.rebalanced_class_summary, sql.REBALANCED_CLASS_SUMMARY_SQL),
    (jobs.split_train_test, sql.SPLIT_TRAIN_TEST_SQL),
    (jobs.split_class_counts, sql.SPLIT_CLASS_COUNTS_SQL),
    (jobs.roc_auc, sql.ROC_AUC_SQL),
    (jobs.read_borrowers_csv, sql.READ_BORROWERS_CSV_SQL),
    (jobs.drop_index, sql.DROP_INDEX_SQL),
    (jobs.malformed_line_report, sql.MALFORMED_LINE_REPORT_SQL),
    (jobs.table_diff, sql.TABLE_DIFF_SQL),
    (jobs.prepare_training_set, sql.PREPARE_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, reference):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), folder, reference)
