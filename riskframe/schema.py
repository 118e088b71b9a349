"""Column names, orders and fixed schemas of the credit-risk tables.

Everything downstream refers to columns through these constants, so a change of
naming happens in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Clean name of the label column.
LABEL = "Target"

# The ten model features in vector order.  The 90-day count comes before the
# 60-89-day count; models and saved vectors depend on this exact order.
FEATURES = [
    "CreditUsage",
    "Age",
    "PastDue_30_59",
    "DebtRatio",
    "MonthlyIncome",
    "NumberOfOpenCreditLinesAndLoans",
    "PastDue_90",
    "NumberRealEstateLoansOrLines",
    "PastDue_60_89",
    "Dependents",
]

# Features that are ratios (doubles in training data, decimals at scoring time).
RATIO_FEATURES = ["CreditUsage", "DebtRatio"]

# Label plus features, the column order of a clean borrower table.
CLEAN_COLUMNS = [LABEL] + FEATURES

# Raw column names of the bureau CSV export, in file order, with their types.
# The first header cell is blank, so Spark names that column _c0.
EXPORT_FIELDS = [
    ("_c0", "int"),
    ("SeriousDlqin2yrs", "int"),
    ("RevolvingUtilizationOfUnsecuredLines", "double"),
    ("age", "int"),
    ("NumberOfTime30-59DaysPastDueNotWorse", "int"),
    ("DebtRatio", "double"),
    ("MonthlyIncome", "int"),
    ("NumberOfOpenCreditLinesAndLoans", "int"),
    ("NumberOfTimes90DaysLate", "int"),
    ("NumberRealEstateLoansOrLines", "int"),
    ("NumberOfTime60-89DaysPastDueNotWorse", "int"),
    ("NumberOfDependents", "int"),
]
EXPORT_COLUMNS = [name for name, _ in EXPORT_FIELDS]

# The header line of an export file: a blank cell, then the eleven names.
EXPORT_HEADER = ",".join([""] + EXPORT_COLUMNS[1:])

# Typed bureau table (the parquet form of the export), in table order.
TABLE_FIELDS = [
    ("row_id", "bigint"),
    ("serious_dlq_2yrs", "int"),
    ("revolving_utilization", "double"),
    ("age_years", "int"),
    ("times_30_59_days_late", "int"),
    ("debt_ratio", "double"),
    ("monthly_income", "int"),
    ("open_credit_lines", "int"),
    ("times_90_days_late", "int"),
    ("real_estate_lines", "int"),
    ("times_60_89_days_late", "int"),
    ("number_of_dependents", "int"),
]
TABLE_COLUMNS = [name for name, _ in TABLE_FIELDS]

# Renames to clean names, from either the typed table names or the export
# header names.  Columns not listed (row_id, line_id, _c0) keep their names.
CLEAN_NAMES = {
    "serious_dlq_2yrs": "Target",
    "SeriousDlqin2yrs": "Target",
    "revolving_utilization": "CreditUsage",
    "RevolvingUtilizationOfUnsecuredLines": "CreditUsage",
    "age_years": "Age",
    "age": "Age",
    "times_30_59_days_late": "PastDue_30_59",
    "NumberOfTime30-59DaysPastDueNotWorse": "PastDue_30_59",
    "debt_ratio": "DebtRatio",
    "monthly_income": "MonthlyIncome",
    "open_credit_lines": "NumberOfOpenCreditLinesAndLoans",
    "times_90_days_late": "PastDue_90",
    "NumberOfTimes90DaysLate": "PastDue_90",
    "real_estate_lines": "NumberRealEstateLoansOrLines",
    "times_60_89_days_late": "PastDue_60_89",
    "NumberOfTime60-89DaysPastDueNotWorse": "PastDue_60_89",
    "number_of_dependents": "Dependents",
    "NumberOfDependents": "Dependents",
}

# Types of the clean columns.
CLEAN_TYPES = {
    "Target": "int",
    "CreditUsage": "double",
    "Age": "int",
    "PastDue_30_59": "int",
    "DebtRatio": "double",
    "MonthlyIncome": "int",
    "NumberOfOpenCreditLinesAndLoans": "int",
    "PastDue_90": "int",
    "NumberRealEstateLoansOrLines": "int",
    "PastDue_60_89": "int",
    "Dependents": "int",
}

# Text pattern of a decision record's time, e.g. "Fri Jan 09 01:24:00 UTC 2026".
RECORD_TIME_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"

# Zone abbreviations a legacy decision log may carry, with their offsets from UTC.
LEGACY_ZONE_OFFSETS = {"UTC": "+00:00", "GMT": "+00:00", "CET": "+01:00", "CEST": "+02:00"}


def spark_type(name: str) -> T.DataType:
    return {
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
        "string": T.StringType(),
    }[name]


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


BORROWERS_SCHEMA = struct(TABLE_FIELDS)
EXPORT_SCHEMA = struct(EXPORT_FIELDS)

APPLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("application_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
    + [T.StructField(f, T.StringType(), True) for f in FEATURES]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), True),
        T.StructField("application_id", T.LongType(), True),
        T.StructField("decided_at", T.TimestampType(), True),
        T.StructField("comments", T.StringType(), True),
    ]
)

DECISION_LOG_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("recordData", T.ArrayType(T.StringType()), True),
        T.StructField("rf", T.StringType(), True),
        T.StructField("lr", T.StringType(), True),
        T.StructField("decision", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
    ]
)

# Layout of the durable decision log.
DECISION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("review_id", T.LongType(), True),
        T.StructField("application_id", T.LongType(), True),
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("recordData", T.ArrayType(T.StringType()), True),
        T.StructField("rf", T.StringType(), True),
        T.StructField("lr", T.StringType(), True),
        T.StructField("decision", T.StringType(), True),
        T.StructField("decided_at", T.TimestampType(), True),
        T.StructField("decision_date", T.DateType(), True),
        T.StructField("time", T.StringType(), True),
    ]
)
DECISION_RECORD_COLUMNS = [f.name for f in DECISION_RECORD_SCHEMA.fields]
