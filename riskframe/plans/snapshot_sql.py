"""Reference SQL (DuckDB dialect) for the snapshot jobs in ``snapshot_jobs``."""

SNAP_CTE = """
s AS (SELECT DISTINCT * FROM student_snapshot),
z AS (
  SELECT s.*, coalesce(gpa_sem1, 0) AS g1, coalesce(gpa_sem2, 0) AS g2, coalesce(gpa_sem3, 0) AS g3,
         coalesce(attendance, 0) AS att, coalesce(lms_logins, 0) AS lg,
         coalesce(facility_access, 0) + coalesce(library_visits, 0) AS eng,
         coalesce(after_hours_wifi, 0) AS wifi, coalesce(assignment_submissions, 0) AS subs
  FROM s
),
f AS (
  SELECT z.*,
         CASE WHEN att < 50 THEN 1 ELSE 0 END AS attendance_critical,
         CASE WHEN att >= 50 AND att < 70 THEN 1 ELSE 0 END AS attendance_low,
         CASE WHEN lg <= 5 THEN 1 ELSE 0 END AS lms_very_low,
         CASE WHEN lg < 10 THEN 1 ELSE 0 END AS lms_decline,
         CAST(eng AS INTEGER) AS campus_engagement,
         CASE WHEN eng < 3 THEN 1 ELSE 0 END AS campus_isolated,
         CASE WHEN wifi > 10 THEN 1 ELSE 0 END AS high_after_hours,
         CASE WHEN subs < 5 THEN 1 ELSE 0 END AS low_assignments
  FROM z
)"""

SNAPSHOT_GPA_FEATURES_SQL = f"""
WITH {SNAP_CTE.strip()}
SELECT student_id, g1 - g3 AS gpa_decline, abs(g1 - g2) AS gpa_sem2_decline,
       abs(g2 - g3) AS gpa_sem3_decline,
       CASE WHEN g3 > 0 THEN g3 WHEN g2 > 0 THEN g2 WHEN g1 > 0 THEN g1 ELSE 0.0 END AS gpa_latest
FROM z
"""

SNAPSHOT_FLAGS_SQL = f"""
WITH {SNAP_CTE.strip()}
SELECT student_id, attendance_critical, attendance_low, lms_very_low, lms_decline,
       campus_engagement, campus_isolated, high_after_hours, low_assignments
FROM f
"""

BRS = ("CAST(3 * attendance_critical + 2 * lms_very_low + 2 * campus_isolated "
       "+ high_after_hours + low_assignments AS DOUBLE) / 5.0")

BEHAVIOURAL_RISK_SCORE_SQL = f"""
WITH {SNAP_CTE.strip()}
SELECT student_id, {BRS} AS behavioural_risk_score FROM f
"""

SNAPSHOT_FEATURE_MATRIX_SQL = f"""
WITH {SNAP_CTE.strip()}
SELECT student_id,
       [g1, g2, g3, att, lg, coalesce(facility_access, 0), coalesce(library_visits, 0), wifi, subs,
        g1 - g3, abs(g1 - g2), abs(g2 - g3), attendance_critical, attendance_low, lms_very_low,
        campus_engagement, campus_isolated, low_assignments, {BRS}]::DOUBLE[] AS features,
       CASE WHEN lower(trim(risk_label)) IN ('high', 'medium', 'low') THEN lower(trim(risk_label)) END
         AS label
FROM f
"""

STUDENT_INDICATORS_SQL = """
SELECT student_id, gpa_sem1 AS first_gpa, gpa_sem3 AS last_gpa, gpa_sem3 < 2.5 AS gpa_warning,
       CASE WHEN attendance < 60 THEN 'Critical' WHEN attendance < 75 THEN 'Below threshold'
            WHEN attendance IS NOT NULL THEN 'Acceptable' END AS attendance_status,
       lms_logins < 5 AS login_warning,
       CASE WHEN gpa_sem3 >= 3.0 THEN 'high' WHEN gpa_sem3 >= 2.5 THEN 'mid'
            WHEN gpa_sem3 IS NOT NULL THEN 'low' END AS gpa_band
FROM (SELECT DISTINCT * FROM student_snapshot)
"""

FILTER_BY_PROGRAMME_SQL = """
SELECT DISTINCT * FROM student_snapshot WHERE contains(lower(programme), 'science')
"""

VALIDATE_RECORDS_SQL = """
SELECT student_id,
       len(list_filter([CASE WHEN student_id IS NULL OR student_id = '' THEN 'id' END,
                        CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                        CASE WHEN programme IS NULL OR programme = '' THEN 'programme' END,
                        CASE WHEN year IS NULL OR year = 0 THEN 'year' END], lambda x: x IS NOT NULL)) = 0
         AS valid,
       list_filter([CASE WHEN student_id IS NULL OR student_id = '' THEN 'id' END,
                    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                    CASE WHEN programme IS NULL OR programme = '' THEN 'programme' END,
                    CASE WHEN year IS NULL OR year = 0 THEN 'year' END], lambda x: x IS NOT NULL)
         AS missing_fields,
       list_filter([CASE WHEN coalesce(gpa_sem1 < 0 OR gpa_sem1 > 4, false)
                          OR coalesce(gpa_sem2 < 0 OR gpa_sem2 > 4, false)
                          OR coalesce(gpa_sem3 < 0 OR gpa_sem3 > 4, false) THEN 'gpa_range' END,
                    CASE WHEN coalesce(attendance < 0 OR attendance > 100, false)
                         THEN 'attendance_range' END], lambda x: x IS NOT NULL) AS warnings
FROM student_snapshot
"""

GPA_TREND_PROJECTION_SQL = """
WITH RECURSIVE s AS (
  SELECT student_id, list_filter([gpa_sem1, gpa_sem2, gpa_sem3], lambda x: x > 0) AS obs
  FROM (SELECT DISTINCT * FROM student_snapshot)
), t AS (
  SELECT student_id, obs, len(obs) AS n,
         CASE WHEN len(obs) = 1 THEN 0.0
              WHEN len(obs) = 2 THEN (obs[2] - obs[1]) / 1
              ELSE ((obs[2] - obs[1]) + (obs[3] - obs[2])) / 2 END AS trend
  FROM s WHERE len(obs) > 0
), proj(student_id, position, g, trend) AS (
  SELECT student_id, n, obs[n], trend FROM t
  UNION ALL
  SELECT student_id, position + 1, least(4.0, greatest(1.5, g + trend)), trend
  FROM proj WHERE position < 8
), observed AS (
  SELECT student_id, CAST(i AS INTEGER) AS position, obs[i] AS g, false AS projected
  FROM t, range(1, n + 1) r(i)
)
SELECT student_id, position, round_even(g * 10, 0) / 10 AS gpa, projected FROM observed
UNION ALL
SELECT p.student_id, CAST(p.position AS INTEGER), round_even(p.g * 10, 0) / 10, true
FROM proj p JOIN t USING (student_id) WHERE p.position > t.n
"""

PROGRAMME_ACADEMIC_RESULTS_SQL = """
WITH RECURSIVE s AS (
  SELECT student_id, programme, list_filter([gpa_sem1, gpa_sem2, gpa_sem3], lambda x: x > 0) AS obs
  FROM (SELECT DISTINCT * FROM student_snapshot) WHERE contains(lower(programme), '')
), t AS (
  SELECT student_id, programme, obs, len(obs) AS n,
         CASE WHEN len(obs) = 1 THEN 0.0
              WHEN len(obs) = 2 THEN (obs[2] - obs[1]) / 1
              ELSE ((obs[2] - obs[1]) + (obs[3] - obs[2])) / 2 END AS trend
  FROM s WHERE len(obs) > 0
), proj(student_id, position, g, trend) AS (
  SELECT student_id, n, obs[n], trend FROM t
  UNION ALL
  SELECT student_id, position + 1, least(4.0, greatest(1.5, g + trend)), trend
  FROM proj WHERE position < 8
), series AS (
  SELECT t.programme, CAST(i AS INTEGER) AS position, round_even(obs[i] * 10, 0) / 10 AS g
  FROM t, range(1, n + 1) r(i)
  UNION ALL
  SELECT t.programme, CAST(p.position AS INTEGER), round_even(p.g * 10, 0) / 10
  FROM proj p JOIN t USING (student_id) WHERE p.position > t.n
), pos AS (SELECT * FROM series WHERE g > 0),
cohort AS (SELECT programme, count(DISTINCT student_id) AS cohort_size FROM s GROUP BY programme)
SELECT c.programme, CAST(r.i AS INTEGER) AS position,
       round_even(sum(CAST(round(p.g * 10) AS BIGINT)) / (10.0 * count(p.g)) * 100, 0) / 100 AS mean_gpa, count(p.g) AS n, max(p.g) AS highest,
       min(p.g) AS lowest, c.cohort_size
FROM cohort c CROSS JOIN range(1, 9) r(i)
LEFT JOIN pos p ON p.programme = c.programme AND p.position = r.i
GROUP BY c.programme, r.i, c.cohort_size
UNION ALL
SELECT c.programme, NULL, round_even(sum(CAST(round(p.g * 10) AS BIGINT)) / (10.0 * count(p.g)) * 100, 0) / 100, count(p.g), max(p.g), min(p.g),
       c.cohort_size
FROM cohort c LEFT JOIN pos p ON p.programme = c.programme
GROUP BY c.programme, c.cohort_size
"""
