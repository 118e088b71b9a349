"""Reference SQL (DuckDB dialect) for the review and decision-log jobs."""

from riskframe.schema import FEATURES

VALIDATE_DECISIONS_SQL = """
SELECT review_id, application_id, comments IS NOT NULL AS accepted,
       CASE WHEN comments IS NULL THEN 'comments required' END AS error
FROM reviews
"""

LATEST_DECISION_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY decided_at DESC, review_id DESC) AS rn,
         count(*) OVER (PARTITION BY application_id) AS reviews
  FROM reviews WHERE comments IS NOT NULL AND decided_at IS NOT NULL
)
SELECT application_id, review_id, decided_at, comments, reviews FROM v WHERE rn = 1
"""

DECISION_COUNTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', decided_at) AS DATE) AS day, count(*) AS reviews,
       count(DISTINCT application_id) AS applications,
       count(*) FILTER (WHERE regexp_matches(comments, '^\\s*\\z')) AS blank_comments
FROM reviews WHERE comments IS NOT NULL AND decided_at IS NOT NULL
GROUP BY 1
"""

# Distinct legacy records with the instant their time text denotes, as a UTC
# wall-clock timestamp: the weekday is ignored, UTC and GMT are +0, CET +1
# and CEST +2 hours.
_TIME_RE = r"^\S+ (\S+) (\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) (\d{4})\z"
RECORDS = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM decision_log) WHERE rn = 1
),
parts AS (
  SELECT *, regexp_extract(time, '{_TIME_RE}', 5) || ' ' || regexp_extract(time, '{_TIME_RE}', 1) || ' '
            || regexp_extract(time, '{_TIME_RE}', 2) || ' ' || regexp_extract(time, '{_TIME_RE}', 3) AS stamp,
            regexp_extract(time, '{_TIME_RE}', 4) AS zone
  FROM d
)
SELECT * EXCLUDE (stamp, zone),
       CASE WHEN regexp_matches(time, '{_TIME_RE}') THEN
         try_strptime(stamp, '%Y %b %d %H:%M:%S') - CASE zone WHEN 'UTC' THEN INTERVAL 0 HOUR
                                                                WHEN 'GMT' THEN INTERVAL 0 HOUR
                                                                WHEN 'CET' THEN INTERVAL 1 HOUR
                                                                WHEN 'CEST' THEN INTERVAL 2 HOUR END
       END AS instant
FROM parts
"""

LIST_DECISIONS_SQL = f"""
WITH r AS ({RECORDS})
SELECT row_number() OVER (ORDER BY instant NULLS FIRST, id) AS seq, id, rf, lr, decision, time FROM r
"""

LOOKUP_DECISION_SQL = f"""
WITH r AS ({RECORDS})
SELECT id, rf, lr, decision, time, {", ".join(f"recordData[{i + 1}] AS {f}" for i, f in enumerate(FEATURES))}
FROM r
WHERE id IN (SELECT id FROM decision_log UNION SELECT upper(id) FROM decision_log)
"""

_NAMES = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

LABEL_FEATURES_SQL = f"""
WITH r AS ({RECORDS})
SELECT id, CAST(i AS INTEGER) AS position, {_NAMES}[i] AS feature, recordData[i] AS value
FROM r, range(1, 11) AS t(i)
WHERE len(recordData) = 10
"""

IMPORT_LEGACY_DECISIONS_SQL = f"""
WITH r AS ({RECORDS})
SELECT id, CAST(NULL AS BIGINT) AS review_id, CAST(NULL AS BIGINT) AS application_id,
       CAST(NULL AS BIGINT) AS submission_id, recordData, rf, lr, decision,
       timezone('UTC', instant) AS decided_at, CAST(instant AS DATE) AS decision_date,
       strftime(instant, '%a %b %d %H:%M:%S UTC %Y') AS time
FROM r
WHERE len(recordData) = 10 AND instant IS NOT NULL
"""
