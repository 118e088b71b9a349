"""Reference SQL (DuckDB dialect) for the borrower jobs.

Each constant states, independently of the Spark code, what one job returns
over the tables registered as views under their own names.  The test suite
runs both and compares the results.
"""

from riskframe.functions.numbers import EXPORT_DOUBLE_PATTERN, INT_PATTERN
from riskframe.schema import EXPORT_FIELDS, EXPORT_HEADER, TABLE_COLUMNS

# The typed table under clean column names.
RENAMED = """
SELECT row_id, serious_dlq_2yrs AS Target, revolving_utilization AS CreditUsage, age_years AS Age,
       times_30_59_days_late AS PastDue_30_59, debt_ratio AS DebtRatio, monthly_income AS MonthlyIncome,
       open_credit_lines AS NumberOfOpenCreditLinesAndLoans, times_90_days_late AS PastDue_90,
       real_estate_lines AS NumberRealEstateLoansOrLines, times_60_89_days_late AS PastDue_60_89,
       number_of_dependents AS Dependents
FROM borrowers
"""

# The three fill values over the renamed table r.
_FILLS = """
fills AS (
  SELECT CAST(trunc(avg(Age) FILTER (WHERE Age >= 14)) AS INTEGER) AS age_fill,
         CAST(trunc(avg(MonthlyIncome)) AS INTEGER) AS income_fill,
         CAST(quantile_disc(Dependents, 0.5) AS INTEGER) AS dependents_fill
  FROM r
)"""

# The cleaned table: fills, then zero for every remaining null or NaN.
def _clean_sql(renamed: str) -> str:
    return f"""
WITH r AS ({renamed}), {_FILLS},
clean AS (
  SELECT row_id,
         coalesce(Target, 0) AS Target,
         coalesce(CASE WHEN isnan(CreditUsage) THEN 0.0 ELSE CreditUsage END, 0.0) AS CreditUsage,
         coalesce(Age, age_fill) AS Age,
         coalesce(PastDue_30_59, 0) AS PastDue_30_59,
         coalesce(CASE WHEN isnan(DebtRatio) THEN 0.0 ELSE DebtRatio END, 0.0) AS DebtRatio,
         coalesce(MonthlyIncome, income_fill) AS MonthlyIncome,
         coalesce(NumberOfOpenCreditLinesAndLoans, 0) AS NumberOfOpenCreditLinesAndLoans,
         coalesce(PastDue_90, 0) AS PastDue_90,
         coalesce(NumberRealEstateLoansOrLines, 0) AS NumberRealEstateLoansOrLines,
         coalesce(PastDue_60_89, 0) AS PastDue_60_89,
         coalesce(Dependents, dependents_fill) AS Dependents
  FROM r, fills
)"""


_CLEAN = _clean_sql(RENAMED)

# Class balance of the cleaned table with target 30 percent.
_BALANCE = """
counts AS (SELECT count(*) AS total, count(*) FILTER (WHERE Target = 1) AS positives FROM clean),
pcts AS (SELECT total, positives, CAST(round(100.0 * (positives::DOUBLE / total::DOUBLE)) AS INTEGER) AS pct FROM counts),
balance AS (
  SELECT total, positives, pct,
         CAST(CASE WHEN positives = 0 OR pct > 30 THEN 0 WHEN pct = 0 THEN 30 ELSE 30 // pct END AS INTEGER) AS k
  FROM pcts
)"""

def _upsampled_sql(renamed: str) -> str:
    return f"""{_clean_sql(renamed)}, {_BALANCE},
upsampled AS (
  SELECT clean.* FROM clean, balance,
         range(CASE WHEN clean.Target = 1 THEN balance.k + 1 ELSE 1 END) AS copies(i)
)"""


_UPSAMPLED = _upsampled_sql(RENAMED)

MEAN_VALID_AGE_SQL = """
SELECT avg(age_years) FILTER (WHERE age_years >= 14) AS age_mean,
       count(age_years) FILTER (WHERE age_years >= 14) AS rows_used,
       CAST(trunc(avg(age_years) FILTER (WHERE age_years >= 14)) AS INTEGER) AS age_fill
FROM borrowers
"""

MEAN_INCOME_SQL = """
SELECT avg(monthly_income) AS income_mean, count(monthly_income) AS rows_used,
       CAST(trunc(avg(monthly_income)) AS INTEGER) AS income_fill
FROM borrowers
"""

MEDIAN_DEPENDENTS_SQL = """
SELECT CAST(quantile_disc(number_of_dependents, 0.5) AS INTEGER) AS median, count(number_of_dependents) AS n
FROM borrowers
"""

CLEANING_FILL_VALUES_SQL = f"""
WITH r AS ({RENAMED}), {_FILLS}
SELECT age_fill, income_fill, dependents_fill FROM fills
"""

RENAME_COLUMNS_SQL = RENAMED

IMPUTE_AGE_SQL = f"""
WITH r AS ({RENAMED}), {_FILLS}
SELECT row_id, Target, CreditUsage, coalesce(Age, age_fill) AS Age, PastDue_30_59, DebtRatio, MonthlyIncome,
       NumberOfOpenCreditLinesAndLoans, PastDue_90, NumberRealEstateLoansOrLines, PastDue_60_89, Dependents
FROM r, fills
"""

IMPUTE_INCOME_SQL = f"""
WITH r AS ({RENAMED}), {_FILLS}
SELECT row_id, Target, CreditUsage, Age, PastDue_30_59, DebtRatio, coalesce(MonthlyIncome, income_fill) AS MonthlyIncome,
       NumberOfOpenCreditLinesAndLoans, PastDue_90, NumberRealEstateLoansOrLines, PastDue_60_89, Dependents
FROM r, fills
"""

IMPUTE_DEPENDENTS_SQL = f"""
WITH r AS ({RENAMED}), {_FILLS}
SELECT row_id, Target, CreditUsage, Age, PastDue_30_59, DebtRatio, MonthlyIncome,
       NumberOfOpenCreditLinesAndLoans, PastDue_90, NumberRealEstateLoansOrLines, PastDue_60_89,
       coalesce(Dependents, dependents_fill) AS Dependents
FROM r, fills
"""

FILL_ZERO_SQL = f"""
WITH r AS ({RENAMED})
SELECT row_id, coalesce(Target, 0) AS Target,
       coalesce(CASE WHEN isnan(CreditUsage) THEN 0.0 ELSE CreditUsage END, 0.0) AS CreditUsage,
       coalesce(Age, 0) AS Age, coalesce(PastDue_30_59, 0) AS PastDue_30_59,
       coalesce(CASE WHEN isnan(DebtRatio) THEN 0.0 ELSE DebtRatio END, 0.0) AS DebtRatio,
       coalesce(MonthlyIncome, 0) AS MonthlyIncome,
       coalesce(NumberOfOpenCreditLinesAndLoans, 0) AS NumberOfOpenCreditLinesAndLoans,
       coalesce(PastDue_90, 0) AS PastDue_90, coalesce(NumberRealEstateLoansOrLines, 0) AS NumberRealEstateLoansOrLines,
       coalesce(PastDue_60_89, 0) AS PastDue_60_89, coalesce(Dependents, 0) AS Dependents
FROM r
"""

CLEAN_BORROWERS_SQL = f"""{_CLEAN}
SELECT * FROM clean
"""

IMPUTE_MEAN_ALL_SQL = f"""
WITH r AS ({RENAMED}),
m AS (
  SELECT CAST(trunc(avg(Target)) AS INTEGER) AS Target,
         avg(CreditUsage) FILTER (WHERE NOT isnan(CreditUsage)) AS CreditUsage,
         CAST(trunc(avg(Age)) AS INTEGER) AS Age,
         CAST(trunc(avg(PastDue_30_59)) AS INTEGER) AS PastDue_30_59,
         avg(DebtRatio) FILTER (WHERE NOT isnan(DebtRatio)) AS DebtRatio,
         CAST(trunc(avg(MonthlyIncome)) AS INTEGER) AS MonthlyIncome,
         CAST(trunc(avg(NumberOfOpenCreditLinesAndLoans)) AS INTEGER) AS NumberOfOpenCreditLinesAndLoans,
         CAST(trunc(avg(PastDue_90)) AS INTEGER) AS PastDue_90,
         CAST(trunc(avg(NumberRealEstateLoansOrLines)) AS INTEGER) AS NumberRealEstateLoansOrLines,
         CAST(trunc(avg(PastDue_60_89)) AS INTEGER) AS PastDue_60_89,
         CAST(trunc(avg(Dependents)) AS INTEGER) AS Dependents
  FROM r
)
SELECT r.*,
       coalesce(r.Target, m.Target) AS Target_imputed,
       CASE WHEN r.CreditUsage IS NULL OR isnan(r.CreditUsage) THEN m.CreditUsage ELSE r.CreditUsage END
         AS CreditUsage_imputed,
       coalesce(r.Age, m.Age) AS Age_imputed,
       coalesce(r.PastDue_30_59, m.PastDue_30_59) AS PastDue_30_59_imputed,
       CASE WHEN r.DebtRatio IS NULL OR isnan(r.DebtRatio) THEN m.DebtRatio ELSE r.DebtRatio END AS DebtRatio_imputed,
       coalesce(r.MonthlyIncome, m.MonthlyIncome) AS MonthlyIncome_imputed,
       coalesce(r.NumberOfOpenCreditLinesAndLoans, m.NumberOfOpenCreditLinesAndLoans)
         AS NumberOfOpenCreditLinesAndLoans_imputed,
       coalesce(r.PastDue_90, m.PastDue_90) AS PastDue_90_imputed,
       coalesce(r.NumberRealEstateLoansOrLines, m.NumberRealEstateLoansOrLines) AS NumberRealEstateLoansOrLines_imputed,
       coalesce(r.PastDue_60_89, m.PastDue_60_89) AS PastDue_60_89_imputed,
       coalesce(r.Dependents, m.Dependents) AS Dependents_imputed
FROM r, m
"""

INCOME_BY_AGE_BAND_SQL = f"""
WITH r AS ({RENAMED}), {_FILLS},
aged AS (SELECT coalesce(Age, age_fill) AS Age, MonthlyIncome FROM r, fills)
SELECT CASE WHEN Age <= 60 THEN 'working' ELSE 'senior' END AS band,
       count(*) AS borrowers, count(MonthlyIncome) AS income_rows, avg(MonthlyIncome) AS mean_income
FROM aged WHERE Age > 17
GROUP BY 1
"""


def _profile_sql(source: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM {source}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


_CLEAN_NAMES = ["Target", "CreditUsage", "Age", "PastDue_30_59", "DebtRatio", "MonthlyIncome",
                "NumberOfOpenCreditLinesAndLoans", "PastDue_90", "NumberRealEstateLoansOrLines",
                "PastDue_60_89", "Dependents"]

PROFILE_CLEAN_BORROWERS_SQL = f"""{_CLEAN}
{_profile_sql("clean", _CLEAN_NAMES)}
"""

PROFILE_COLUMNS_SQL = f"""
WITH r AS ({RENAMED})
{_profile_sql("r", _CLEAN_NAMES)}
"""

FILTER_CLASS_SQL = "SELECT * FROM borrowers WHERE serious_dlq_2yrs = 1"

WRITE_CSV_SQL = "SELECT * FROM borrowers"


def _missing_sql() -> str:
    columns = [
        ("row_id", False, "false"),
        ("serious_dlq_2yrs", False, "false"),
        ("revolving_utilization", True, "revolving_utilization > 1 AND NOT isnan(revolving_utilization)"),
        ("age_years", False, "age_years < 14"),
        ("times_30_59_days_late", False, "times_30_59_days_late >= 96"),
        ("debt_ratio", True, "debt_ratio > 1 AND NOT isnan(debt_ratio)"),
        ("monthly_income", False, "false"),
        ("open_credit_lines", False, "false"),
        ("times_90_days_late", False, "times_90_days_late >= 96"),
        ("real_estate_lines", False, "false"),
        ("times_60_89_days_late", False, "times_60_89_days_late >= 96"),
        ("number_of_dependents", False, "false"),
    ]
    parts = []
    for name, is_double, odd in columns:
        nans = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"{nans} AS nans, count(*) FILTER (WHERE {odd}) AS out_of_range, "
            f"count(*) FILTER (WHERE {name} IS NULL)::DOUBLE / count(*) AS null_share FROM borrowers"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_sql()

ASSEMBLE_FEATURES_SQL = f"""{_CLEAN}
SELECT row_id, Target,
       [CreditUsage::DOUBLE, Age::DOUBLE, PastDue_30_59::DOUBLE, DebtRatio::DOUBLE, MonthlyIncome::DOUBLE,
        NumberOfOpenCreditLinesAndLoans::DOUBLE, PastDue_90::DOUBLE, NumberRealEstateLoansOrLines::DOUBLE,
        PastDue_60_89::DOUBLE, Dependents::DOUBLE] AS features
FROM clean
"""

INDEX_LABEL_SQL = f"""{_CLEAN},
freq AS (SELECT Target, count(*) AS n FROM clean GROUP BY Target),
ranks AS (SELECT Target, (row_number() OVER (ORDER BY n DESC, CAST(Target AS VARCHAR)) - 1)::DOUBLE AS label FROM freq)
SELECT clean.row_id, clean.Target, ranks.label FROM clean JOIN ranks USING (Target)
"""

CLASS_BALANCE_SQL = f"""{_CLEAN}, {_BALANCE}
SELECT total, positives, pct, k, total + k * positives AS rows_after FROM balance
"""

UPSAMPLE_MINORITY_SQL = f"""{_UPSAMPLED}
SELECT row_id, Target, CreditUsage, Age, PastDue_30_59, DebtRatio, MonthlyIncome, NumberOfOpenCreditLinesAndLoans,
       PastDue_90, NumberRealEstateLoansOrLines, PastDue_60_89, Dependents
FROM upsampled
"""

REBALANCED_CLASS_SUMMARY_SQL = f"""{_UPSAMPLED}
SELECT Target, count(*) AS borrowers, avg(Age) AS mean_age, avg(MonthlyIncome) AS mean_income
FROM upsampled GROUP BY Target
"""

# The seeded split: row_id times 48271 to the power of the seed 1225, modulo the prime 2^31 - 1,
# as a share of that prime; the lowest 30 % are the test side.
_SIDE = """CASE WHEN (((row_id % 2147483647 + 2147483647) % 2147483647) * 632798657 % 2147483647)::DOUBLE
                    / 2147483647 < 0.3 THEN 'test' ELSE 'train' END"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT row_id, {_SIDE} AS side FROM (SELECT DISTINCT row_id FROM borrowers)
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH s AS (SELECT *, {_SIDE} AS side FROM borrowers),
train AS (SELECT coalesce(serious_dlq_2yrs, 0) AS Target FROM s WHERE side = 'train'),
test AS (SELECT coalesce(serious_dlq_2yrs, 0) AS Target FROM s WHERE side = 'test'),
counts AS (SELECT count(*) AS total, count(*) FILTER (WHERE Target = 1) AS positives FROM train),
pcts AS (SELECT total, positives, CAST(round(100.0 * (positives::DOUBLE / total::DOUBLE)) AS INTEGER) AS pct FROM counts),
balance AS (SELECT CASE WHEN positives = 0 OR pct > 30 THEN 0 WHEN pct = 0 THEN 30 ELSE 30 // pct END AS k FROM pcts)
SELECT 'train' AS side, Target, count(*) * CASE WHEN Target = 1 THEN max(k) + 1 ELSE 1 END AS rows
FROM train, balance GROUP BY Target
UNION ALL
SELECT 'test' AS side, Target, count(*) AS rows FROM test GROUP BY Target
"""


def _auc_sql() -> str:
    features = _CLEAN_NAMES[1:]
    stacked = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS column_name, {f}::DOUBLE AS score, Target FROM clean" for f in features)
    return f"""{_CLEAN},
s AS ({stacked}),
g AS (SELECT column_name, score, count(*) FILTER (WHERE Target = 1) AS pos,
             count(*) FILTER (WHERE Target <> 1) AS neg FROM s GROUP BY column_name, score),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY column_name ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT column_name, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM w GROUP BY column_name
"""


ROC_AUC_SQL = _auc_sql()


# The bureau export read from its lines.  Fields are split by a pattern that
# keeps a double-quoted field (with "" for a quote) whole, unquoted, then held
# to the same rules as the reader: ints are ASCII digits with an optional sign
# within 32 bits, doubles plain decimals or NaN/Infinity, empty means null.
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,]*),'


def _unquoted(i: int) -> str:
    raw = f"fields[{i + 1}]"
    return (f"CASE WHEN len({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
            f"THEN replace({raw}[2:len({raw}) - 1], '\"\"', '\"') ELSE {raw} END")


def _field_ok(name: str, type_name: str) -> str:
    f = f'"f_{name}"'
    if type_name == "int":
        good = f"(regexp_matches({f}, '{INT_PATTERN}') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
    else:
        good = f"regexp_matches({f}, '{EXPORT_DOUBLE_PATTERN}')"
    return f"({f} IS NULL OR {f} = '' OR {good})"


def _field_value(name: str, type_name: str) -> str:
    f = f'"f_{name}"'
    if type_name == "int":
        value = f"TRY_CAST({f} AS INTEGER)"
    else:
        value = (f"CASE WHEN {f} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
                 f"WHEN regexp_matches({f}, '^\\+?Inf(inity)?\\z') THEN CAST('inf' AS DOUBLE) "
                 f"WHEN regexp_matches({f}, '^-Inf(inity)?\\z') THEN CAST('-inf' AS DOUBLE) "
                 f"ELSE TRY_CAST({f} AS DOUBLE) END")
    return f'CASE WHEN {f} IS NULL OR {f} = \'\' THEN NULL ELSE {value} END AS "{name}"'


_CLASSIFIED_LINES = f"""
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM borrower_lines),
d AS (SELECT * FROM l WHERE trim(text) <> '' AND text <> '{EXPORT_HEADER}'),
s AS (SELECT *, regexp_extract_all(text || ',', '{_CSV_FIELD}', 1) AS fields FROM d),
f AS (SELECT *, {", ".join(f'{_unquoted(i)} AS "f_{n}"' for i, (n, _) in enumerate(EXPORT_FIELDS))} FROM s),
c AS (SELECT *, CASE WHEN len(fields) <> {len(EXPORT_FIELDS)} THEN 'field_count' END AS count_reason,
             CASE {" ".join(f"WHEN NOT {_field_ok(n, t)} THEN '{n}'" for n, t in EXPORT_FIELDS)} END AS bad_field
      FROM f)"""

READ_BORROWERS_CSV_SQL = f"""{_CLASSIFIED_LINES}
SELECT line_id, {", ".join(_field_value(n, t) for n, t in EXPORT_FIELDS)}
FROM c WHERE count_reason IS NULL AND bad_field IS NULL
"""

DROP_INDEX_SQL = f"""
SELECT * EXCLUDE ("_c0") FROM ({READ_BORROWERS_CSV_SQL})
"""

MALFORMED_LINE_REPORT_SQL = f"""{_CLASSIFIED_LINES}
SELECT line_id, file_name, line_no, coalesce(count_reason, 'bad_value') AS reason,
       CASE WHEN count_reason IS NULL THEN bad_field END AS bad_field, text AS line
FROM c WHERE count_reason IS NOT NULL OR bad_field IS NOT NULL
"""

_TABLE_NAMES = TABLE_COLUMNS[1:]
_EXPORT_NAMES = [n for n, _ in EXPORT_FIELDS[1:]]

TABLE_DIFF_SQL = f"""
WITH b_rows AS ({READ_BORROWERS_CSV_SQL}),
a AS (SELECT {", ".join(f'{n} AS c{i}' for i, n in enumerate(_TABLE_NAMES))} FROM borrowers),
b AS (SELECT {", ".join(f'"{n}" AS c{i}' for i, n in enumerate(_EXPORT_NAMES))} FROM b_rows),
u AS (SELECT *, 1 AS na, 0 AS nb FROM a UNION ALL SELECT *, 0 AS na, 1 AS nb FROM b),
g AS (SELECT {", ".join(f"c{i}" for i in range(11))}, sum(na) AS na, sum(nb) AS nb
      FROM u GROUP BY {", ".join(f"c{i}" for i in range(11))})
SELECT 'a_only' AS side, CAST(sum(na) AS BIGINT) AS rows, CAST(sum(greatest(na - nb, 0)) AS BIGINT) AS missing,
       count(*) FILTER (WHERE na > nb) AS distinct_missing FROM g
UNION ALL
SELECT 'b_only' AS side, CAST(sum(nb) AS BIGINT) AS rows, CAST(sum(greatest(nb - na, 0)) AS BIGINT) AS missing,
       count(*) FILTER (WHERE nb > na) AS distinct_missing FROM g
"""

_READ_RENAMED = f"""
SELECT line_id AS row_id, "SeriousDlqin2yrs" AS Target, "RevolvingUtilizationOfUnsecuredLines" AS CreditUsage,
       age AS Age, "NumberOfTime30-59DaysPastDueNotWorse" AS PastDue_30_59, "DebtRatio" AS DebtRatio,
       "MonthlyIncome" AS MonthlyIncome, "NumberOfOpenCreditLinesAndLoans" AS NumberOfOpenCreditLinesAndLoans,
       "NumberOfTimes90DaysLate" AS PastDue_90, "NumberRealEstateLoansOrLines" AS NumberRealEstateLoansOrLines,
       "NumberOfTime60-89DaysPastDueNotWorse" AS PastDue_60_89, "NumberOfDependents" AS Dependents
FROM ({READ_BORROWERS_CSV_SQL})
"""

PREPARE_TRAINING_SET_SQL = f"""{_upsampled_sql(_READ_RENAMED)}
SELECT {", ".join(_CLEAN_NAMES)} FROM upsampled
"""
