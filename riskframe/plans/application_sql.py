"""Reference SQL (DuckDB dialect) for the application validation jobs.

Fields are normalised from any Unicode decimal digit to ASCII with one
``translate`` whose mapping is derived from the Unicode database, then
guarded by the same patterns as the Spark code before they are cast.
"""

from riskframe.functions.numbers import DECIMAL_PATTERN, INT_PATTERN, unicode_digit_map
from riskframe.schema import FEATURES, RATIO_FEATURES

_SOURCE_DIGITS, _ASCII_DIGITS = unicode_digit_map()


def _parsed(field: str) -> str:
    norm = f"translate({field}, '{_SOURCE_DIGITS}', '{_ASCII_DIGITS}')"
    if field in RATIO_FEATURES:
        return f"CASE WHEN regexp_matches({norm}, '{DECIMAL_PATTERN}') THEN TRY_CAST({norm} AS DECIMAL(38,18)) END"
    return f"CASE WHEN regexp_matches({norm}, '{INT_PATTERN}') THEN TRY_CAST({norm} AS INTEGER) END"


_ERRORS = "list_filter([" + ", ".join(
    f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in FEATURES) + "], lambda x: x IS NOT NULL)"

# One row per distinct submission with parsed fields and failing field names.
VALIDATED = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn FROM applications) WHERE rn = 1
),
p AS (
  SELECT submission_id, application_id, submitted_at,
         {", ".join(f"{_parsed(f)} AS {f}" for f in FEATURES)}
  FROM d
),
v AS (SELECT *, {_ERRORS} AS errors FROM p)
SELECT submission_id, application_id, submitted_at, len(errors) = 0 AS accepted, errors, {", ".join(FEATURES)}
FROM v
"""

VALIDATE_APPLICATIONS_SQL = VALIDATED

PENDING_REVIEWS_SQL = f"""
WITH v AS ({VALIDATED}),
subs AS (
  SELECT application_id, count(*) AS submissions, min(submitted_at) AS first_submitted_at,
         max(submitted_at) AS last_submitted_at
  FROM v WHERE accepted GROUP BY application_id
)
SELECT * FROM subs
WHERE application_id NOT IN (SELECT application_id FROM reviews WHERE comments IS NOT NULL)
"""

UNMATCHED_REVIEWS_SQL = f"""
WITH v AS ({VALIDATED}),
s AS (SELECT application_id, max(CAST(accepted AS INTEGER)) AS ok FROM v GROUP BY application_id)
SELECT r.review_id, r.application_id,
       CASE WHEN s.ok IS NULL THEN 'unknown_application' ELSE 'no_valid_submission' END AS reason
FROM reviews r LEFT JOIN s ON r.application_id = s.application_id
WHERE r.comments IS NOT NULL AND (s.ok IS NULL OR s.ok = 0)
"""

REJECTION_COUNTS_BY_FIELD_SQL = f"""
WITH v AS ({VALIDATED}),
rej AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, errors FROM v WHERE NOT accepted),
per_day AS (SELECT day, count(*) AS rejected_that_day FROM rej GROUP BY day),
fields AS (SELECT day, unnest(errors) AS field FROM rej)
SELECT f.day, f.field, count(*) AS failures, max(p.rejected_that_day) AS rejected_that_day
FROM fields f JOIN per_day p USING (day)
GROUP BY f.day, f.field
"""
