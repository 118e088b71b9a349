"""Cleaning: fill rules, truncation, lower median and the zero fill."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import clean
from riskframe.schema import CLEAN_COLUMNS

CLEAN_DDL = (
    "row_id bigint, Target int, CreditUsage double, Age int, PastDue_30_59 int, DebtRatio double, "
    "MonthlyIncome int, NumberOfOpenCreditLinesAndLoans int, PastDue_90 int, NumberRealEstateLoansOrLines int, "
    "PastDue_60_89 int, Dependents int"
)


def _row(i, target=0, usage=0.1, age=40, income=3000, dependents=1, debt=0.2):
    return (i, target, usage, age, 0, debt, income, 5, 0, 1, 0, dependents)


def test_fills_of_five_rows(spark):
    rows = [_row(1, age=None, income=None, dependents=None)] + [
        _row(i + 2, age=a, income=m, dependents=d)
        for i, (a, m, d) in enumerate([(20, 2000, 1), (60, 6000, 1), (30, 3000, 3), (50, 5000, 3)])
    ]
    df = spark.createDataFrame(rows, CLEAN_DDL)
    assert clean.fill_values(df) == {"Age": 40, "MonthlyIncome": 4000, "Dependents": 1}
    first = clean.BorrowerCleaner().fit(df).transform(df).where("row_id = 1").first()
    assert (first.Age, first.MonthlyIncome, first.Dependents) == (40, 4000, 1)


def test_age_mean_truncates_and_keeps_implausible_ages(spark):
    rows = [_row(i, age=a) for i, a in enumerate([None, 5, 14, 15, 15])]
    df = spark.createDataFrame(rows, CLEAN_DDL)
    out = {r.row_id: r.Age for r in clean.impute_age(df).collect()}
    assert out == {0: 14, 1: 5, 2: 14, 3: 15, 4: 15}


def test_income_mean_truncates(spark):
    df = spark.createDataFrame([_row(1, income=2), _row(2, income=3), _row(3, income=None)] + [_row(4, income=3)],
                               CLEAN_DDL)
    assert clean.fill_values_of(df, "MonthlyIncome") == 2


def test_null_label_and_nan_become_zero(spark):
    df = spark.createDataFrame([_row(1, target=None, usage=float("nan")), _row(2, target=1)], CLEAN_DDL)
    out = {r.row_id: r for r in clean.fill_zero(df).collect()}
    assert out[1].Target == 0 and out[1].CreditUsage == 0.0
    assert out[2].Target == 1


def test_all_null_income_names_the_column(spark):
    df = spark.createDataFrame([_row(1, income=None), _row(2, income=None)], CLEAN_DDL)
    with pytest.raises(ValueError, match="MonthlyIncome"):
        clean.fill_values(df)


def test_drop_mode_removes_null_labels_before_statistics(spark):
    df = spark.createDataFrame([_row(1, target=None, age=90), _row(2, age=20), _row(3, age=None)], CLEAN_DDL)
    out = clean.BorrowerCleaner(nullLabel="drop").fit(df).transform(df)
    assert sorted(r.row_id for r in out.collect()) == [2, 3]
    assert out.where("row_id = 3").first().Age == 20


def test_impute_mean_all_keeps_ints_int(spark):
    df = spark.createDataFrame([_row(1, age=None), _row(2, age=20), _row(3, age=21)], CLEAN_DDL)
    out = clean.impute_mean_all(df)
    assert dict(out.dtypes)["Age_imputed"] == "int"
    assert out.where("row_id = 1").first().Age_imputed == 20


cell = st.one_of(st.none(), st.integers(min_value=-5, max_value=120))
ratio = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=1e6))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 1)), ratio, cell, cell, cell), min_size=1, max_size=30))
def test_cleaning_keeps_rows_and_leaves_no_nulls(spark, values):
    rows = [(i, t, u, a, 0, 0.5, m, 1, 0, 0, 0, d) for i, (t, u, a, m, d) in enumerate(values)]
    rows.append((len(rows), 0, 0.5, 30, 0, 0.5, 1000, 1, 0, 0, 0, 1))
    df = spark.createDataFrame(rows, CLEAN_DDL)
    out = clean.BorrowerCleaner().fit(df).transform(df).collect()
    assert len(out) == len(rows)
    for r in out:
        for c in CLEAN_COLUMNS:
            assert r[c] is not None and r[c] == r[c]
