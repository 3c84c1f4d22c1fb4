"""Reference SQL (DuckDB dialect) for the maintenance jobs in ``maintenance_jobs``."""

INSERT_IF_ABSENT_SQL = """
WITH target AS (SELECT DISTINCT * FROM lms_activity WHERE RecordedAt < TIMESTAMP '2026-07-01 00:00:00'),
batch AS (SELECT DISTINCT * FROM lms_activity WHERE RecordedAt >= TIMESTAMP '2026-07-01 00:00:00'),
cand AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY StudentID, WeekOf ORDER BY ActivityID) = 1
)
SELECT * FROM target
UNION ALL
SELECT c.* FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.StudentID = c.StudentID AND t.WeekOf = c.WeekOf)
"""

CASCADE_CHANGES_SQL = """
WITH w AS (SELECT StudentID FROM student WHERE EnrolmentStatus = 'Withdrawn'),
b AS (SELECT StudentID FROM w WHERE StudentID IN (SELECT StudentID FROM intervention_log)),
r AS (SELECT StudentID FROM w WHERE StudentID NOT IN (SELECT StudentID FROM b)),
rp AS (SELECT PredictionID FROM risk_prediction WHERE StudentID IN (SELECT StudentID FROM r))
SELECT 'student' AS table_name, (SELECT count(*) FROM student) AS rows_before,
       (SELECT count(*) FROM student WHERE StudentID NOT IN (SELECT StudentID FROM r)) AS rows_after
UNION ALL SELECT 'lms_activity', (SELECT count(*) FROM lms_activity),
       (SELECT count(*) FROM lms_activity WHERE StudentID NOT IN (SELECT StudentID FROM r))
UNION ALL SELECT 'campus_behaviour', (SELECT count(*) FROM campus_behaviour),
       (SELECT count(*) FROM campus_behaviour WHERE StudentID NOT IN (SELECT StudentID FROM r))
UNION ALL SELECT 'academic_record', (SELECT count(*) FROM academic_record),
       (SELECT count(*) FROM academic_record WHERE StudentID NOT IN (SELECT StudentID FROM r))
UNION ALL SELECT 'risk_prediction', (SELECT count(*) FROM risk_prediction),
       (SELECT count(*) FROM risk_prediction WHERE StudentID NOT IN (SELECT StudentID FROM r))
UNION ALL SELECT 'shap_explanation', (SELECT count(*) FROM shap_explanation),
       (SELECT count(*) FROM shap_explanation WHERE PredictionID NOT IN (SELECT PredictionID FROM rp))
UNION ALL SELECT 'blocked_students', (SELECT count(*) FROM w), (SELECT count(*) FROM b)
"""

RELOAD_WAREHOUSE_SQL = """
SELECT 'student' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM student)) AS rows_loaded
UNION ALL SELECT 'counsellor', (SELECT count(*) FROM (SELECT DISTINCT * FROM counsellor))
UNION ALL SELECT 'model_registry', (SELECT count(*) FROM (SELECT DISTINCT * FROM model_registry))
UNION ALL SELECT 'lms_activity', (SELECT count(*) FROM (SELECT DISTINCT * FROM lms_activity))
UNION ALL SELECT 'academic_record', (SELECT count(*) FROM (SELECT DISTINCT * FROM academic_record))
UNION ALL SELECT 'campus_behaviour', (SELECT count(*) FROM (SELECT DISTINCT * FROM campus_behaviour))
UNION ALL SELECT 'processed_features', 0
UNION ALL SELECT 'risk_prediction', (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_prediction))
UNION ALL SELECT 'shap_explanation', (SELECT count(*) FROM (SELECT DISTINCT * FROM shap_explanation))
UNION ALL SELECT 'intervention_log', (SELECT count(*) FROM (SELECT DISTINCT * FROM intervention_log))
UNION ALL SELECT 'audit_log', (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log))
"""
