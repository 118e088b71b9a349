"""Application and decision validation."""

from riskframe.operators import validate
from riskframe.schema import FEATURES

APPS_DDL = "submission_id bigint, application_id bigint, submitted_at timestamp, " + ", ".join(
    f"{f} string" for f in FEATURES)
GOOD = ["0.25", "45", "0", "0.3", "5000", "8", "0", "1", "0", "2"]


def _app(i, **overrides):
    values = dict(zip(FEATURES, GOOD))
    values.update(overrides)
    return (i, 100 + i, None, *[values[f] for f in FEATURES])


def test_age_edge_values(spark):
    cases = {1: "", 2: " 4 ", 3: "4.0", 4: "2147483648", 5: "-4", 6: "４５", 7: "NaN", 8: "0x1F", 9: "4,200",
             10: None, 11: "+7", 12: "42\n"}
    df = spark.createDataFrame([_app(i, Age=v) for i, v in cases.items()], APPS_DDL)
    out = {r.submission_id: r for r in validate.validate_applications(df).collect()}
    accepted = {i for i, r in out.items() if r.accepted}
    assert accepted == {5, 6, 11}
    assert out[6].Age == 45 and out[5].Age == -4 and out[11].Age == 7
    for i in set(cases) - accepted:
        assert out[i].errors == ["Age"] and out[i].Age is None


def test_ratio_parsing(spark):
    cases = {1: "1e3", 2: "0.123456", 3: "-0.5", 4: "5.", 5: ".5", 6: "abc", 7: "1e400", 8: "n/a", 9: "１.５"}
    df = spark.createDataFrame([_app(i, DebtRatio=v) for i, v in cases.items()], APPS_DDL)
    out = {r.submission_id: r for r in validate.validate_applications(df).collect()}
    assert {i for i, r in out.items() if r.accepted} == {1, 2, 3, 4, 5, 9}
    assert float(out[1].DebtRatio) == 1000.0 and float(out[9].DebtRatio) == 1.5


def test_errors_in_feature_order_and_copies_merged(spark):
    row = _app(1, MonthlyIncome="", CreditUsage="x", Dependents="NA")
    df = spark.createDataFrame([row, row, _app(2)], APPS_DDL)
    out = {r.submission_id: r for r in validate.validate_applications(df).collect()}
    assert len(out) == 2
    assert out[1].errors == ["CreditUsage", "MonthlyIncome", "Dependents"]
    assert out[2].errors == [] and out[2].accepted


def test_decision_needs_a_comment_field(spark):
    rows = [(1, 10, None, None), (2, 10, None, ""), (3, 11, None, " \t"), (4, 12, None, "ok")]
    reviews = spark.createDataFrame(rows, "review_id bigint, application_id bigint, decided_at timestamp, comments string")
    out = {r.review_id: (r.accepted, r.error) for r in validate.validate_decisions(reviews).collect()}
    assert out == {1: (False, "comments required"), 2: (True, None), 3: (True, None), 4: (True, None)}
