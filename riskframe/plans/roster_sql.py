"""Reference SQL (DuckDB dialect) for the roster jobs in ``roster_jobs``."""

ROSTER_CTE = """
base AS (
  SELECT DISTINCT student_id AS id, name, programme, coalesce(year, 1) AS year,
         [gpa_sem1, gpa_sem2, gpa_sem3]::DOUBLE[] AS gpa, attendance, lms_logins AS lmsLogins,
         facility_access AS facilityAccess
  FROM student_snapshot
),
p AS (SELECT * FROM roster_patch QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time) = 1),
ap AS (SELECT * FROM p WHERE id IN (SELECT id FROM base)),
roster AS (
  SELECT b.id, b.name, b.programme, b.year, CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'risk')) THEN (SELECT ap.risk FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'risk') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE CAST(NULL AS DOUBLE) END AS risk,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'tier')) THEN (SELECT ap.tier FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'tier') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE CAST(NULL AS VARCHAR) END AS tier,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'gpa')) THEN (SELECT ap.gpa FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'gpa') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE b.gpa END AS gpa,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'attendance')) THEN (SELECT ap.attendance FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'attendance') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE b.attendance END AS attendance,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'lmsLogins')) THEN (SELECT ap.lmsLogins FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'lmsLogins') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE b.lmsLogins END AS lmsLogins,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'facilityAccess')) THEN (SELECT ap.facilityAccess FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'facilityAccess') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE b.facilityAccess END AS facilityAccess,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'explanation')) THEN (SELECT ap.explanation FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'explanation') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE CAST(NULL AS VARCHAR) END AS explanation,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'intervention')) THEN (SELECT ap.intervention FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'intervention') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE CAST(NULL AS VARCHAR[]) END AS intervention,
         CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'shap')) THEN (SELECT ap.shap FROM ap WHERE ap.id = b.id AND list_contains(ap.set_fields, 'shap') ORDER BY ap.event_time DESC, ap.event_id DESC LIMIT 1) ELSE NULL END AS shap,
         (SELECT CAST(max(ap.event_time) AS DATE) FROM ap WHERE ap.id = b.id) AS lastUpdated
  FROM base b
)"""

APPLY_ROSTER_PATCHES_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT id, name, programme, year, gpa, attendance, lmsLogins, facilityAccess, risk, tier,
       explanation, intervention, shap, lastUpdated
FROM roster
"""

INGEST_SNAPSHOT_SQL = """
SELECT student_id AS id, name, programme, coalesce(year, 1) AS year,
       [gpa_sem1, gpa_sem2, gpa_sem3]::DOUBLE[] AS gpa, attendance, lms_logins AS lmsLogins,
       facility_access AS facilityAccess
FROM student_snapshot
"""

PROJECT_BY_ROLE_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT id, name, programme, year, gpa, attendance, lmsLogins, facilityAccess, risk, tier,
       intervention, lastUpdated
FROM roster
"""

RISK_STATISTICS_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT count(*) AS total, count(*) FILTER (WHERE tier = 'high') AS high,
       count(*) FILTER (WHERE tier = 'medium') AS medium,
       count(*) FILTER (WHERE tier = 'low') AS low,
       coalesce(round_even(avg(coalesce(risk, 0.0)) * 1000, 0) / 1000, 0.0) AS mean_risk
FROM roster
"""

SEMESTER_CLASS_AVERAGES_SQL = f"""
WITH {ROSTER_CTE.strip()},
v AS (
  SELECT CAST(i AS INTEGER) AS position, gpa[i] AS g
  FROM roster, range(1, 9) r(i) WHERE i <= len(gpa) AND gpa[i] > 0
)
SELECT pos.position, round_even(avg(v.g) * 100, 0) / 100 AS mean_gpa, count(v.g) AS n
FROM (SELECT CAST(i AS INTEGER) AS position FROM range(1, 9) r(i)) pos
LEFT JOIN v USING (position) GROUP BY pos.position
"""

RISK_RANKING_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT id, risk, tier, row_number() OVER (ORDER BY risk DESC NULLS LAST, id) AS rank FROM roster
"""

TOP_RISK_FACTORS_SQL = f"""
WITH {ROSTER_CTE.strip()},
r AS (
  SELECT id, list_filter(shap, lambda e: e.value > 0)[1:3] AS pos,
         list_max(list_transform(shap, lambda e: abs(e.value))) AS m
  FROM roster WHERE len(shap) > 0
)
SELECT id, CAST(i AS INTEGER) AS position, pos[i].feature AS feature, pos[i].value AS value,
       CAST(floor(100.0 * pos[i].value / m + 0.5) AS INTEGER) AS pct
FROM r, range(1, 4) t(i) WHERE i <= len(pos)
"""

FLATTEN_ROSTER_SQL = """
WITH p AS (SELECT * FROM roster_patch
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time) = 1)
SELECT event_id, id,
       CASE WHEN len(gpa) >= 1 THEN gpa[1] ELSE 0.0 END AS gpa_sem1,
       CASE WHEN len(gpa) >= 2 THEN gpa[2] WHEN len(gpa) >= 1 THEN gpa[1] ELSE 0.0 END AS gpa_sem2,
       CASE WHEN len(gpa) >= 3 THEN gpa[3] WHEN len(gpa) >= 1 THEN gpa[1] ELSE 0.0 END AS gpa_sem3
FROM p WHERE gpa IS NOT NULL
"""

LOOKUP_STUDENTS_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT id, name, programme, year, risk, tier, lastUpdated FROM roster
WHERE id IN (SELECT id FROM roster_patch)
"""

MERGE_PREDICTIONS_SQL = """
WITH base AS (SELECT DISTINCT student_id AS id FROM student_snapshot),
latest AS (
  SELECT * FROM risk_prediction
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY PredictionDate DESC, PredictionID DESC) = 1
)
SELECT b.id, CAST(l.RiskScore AS DOUBLE) AS risk, lower(trim(l.RiskLabel)) AS tier,
       CAST(l.PredictionDate AS DATE) AS lastUpdated
FROM base b LEFT JOIN latest l ON l.StudentID = b.id
"""

AUDIT_TRAIL_SQL = """
WITH base AS (SELECT DISTINCT student_id AS id FROM student_snapshot),
p AS (SELECT * FROM roster_patch QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time) = 1),
ap AS (SELECT * FROM p WHERE id IN (SELECT id FROM base))
SELECT a.event_id, a.event_time AS time, a.user, 'Updated student' AS action, a.id AS target,
       coalesce((SELECT b.tier FROM ap b
                 WHERE b.id = a.id AND list_contains(b.set_fields, 'tier')
                   AND (b.event_time < a.event_time
                        OR (b.event_time = a.event_time AND b.event_id <= a.event_id))
                 ORDER BY b.event_time DESC, b.event_id DESC LIMIT 1), 'info') AS level
FROM ap a
ORDER BY time DESC, a.event_id DESC
"""

FILTER_BY_TIER_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT id, name, programme, year, gpa, attendance, lmsLogins, facilityAccess, risk, tier,
       explanation, intervention, shap, lastUpdated
FROM roster WHERE tier = 'high'
"""

DASHBOARD_COUNTS_SQL = f"""
WITH {ROSTER_CTE.strip()}
SELECT count(*) AS total, count(*) FILTER (WHERE tier = 'high') AS high,
       count(*) FILTER (WHERE tier = 'medium') AS medium,
       count(*) FILTER (WHERE tier = 'low') AS low,
       (SELECT count(*) FROM counsellor WHERE IsActive = 1) AS active_staff
FROM roster
"""

SCAN_SNAPSHOT_CSV_SQL = "SELECT * FROM student_snapshot"
