"""Reference SQL (DuckDB dialect) for the reporting jobs in ``report_jobs``."""

from riskframe.plans.panel_sql import ACADEMIC_DEDUPED_CTE, CAMPUS_SEMESTER_CTE, SEMESTER

LATEST_PER_STUDENT_SQL = """
SELECT * FROM risk_prediction p
WHERE PredictionDate = (SELECT max(PredictionDate) FROM risk_prediction q
                        WHERE q.StudentID = p.StudentID)
"""

LATEST_ACADEMIC_CTE = f"""
{ACADEMIC_DEDUPED_CTE.strip()},
acad_latest AS (
  SELECT * FROM acad
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY Semester DESC, RecordID) = 1
)"""

HIGH_RISK_FEED_SQL = f"""
WITH {LATEST_ACADEMIC_CTE.strip()},
latest AS (
  SELECT * FROM risk_prediction p
  WHERE PredictionDate = (SELECT max(PredictionDate) FROM risk_prediction q
                          WHERE q.StudentID = p.StudentID)
)
SELECT s.StudentID, s.FullName, s.Programme, s.YearOfStudy, l.RiskScore, l.RiskLabel,
       l.PredictionDate, l.Reviewed, a.GPA, a.GPAChange, a.AcademicStanding
FROM latest l JOIN student s ON s.StudentID = l.StudentID
LEFT JOIN acad_latest a ON a.StudentID = l.StudentID
WHERE l.RiskLabel = 'High'
ORDER BY l.RiskScore DESC
"""

STUDENT_RISK_PROFILE_SQL = f"""
WITH {LATEST_ACADEMIC_CTE.strip()},
latest AS (
  SELECT * FROM risk_prediction p
  WHERE PredictionDate = (SELECT max(PredictionDate) FROM risk_prediction q
                          WHERE q.StudentID = p.StudentID)
),
camp AS (
  SELECT * FROM campus_behaviour
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY RecordDate DESC, BehaviourID) = 1
),
lms AS (
  SELECT * FROM lms_activity
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY WeekOf DESC, ActivityID) = 1
)
SELECT s.StudentID, s.FullName, s.Programme, s.YearOfStudy, s.Gender,
       l.RiskScore, l.RiskLabel, l.PredictionDate, a.GPA, a.GPAChange, a.AcademicStanding,
       c.AttendanceRate, c.LateNightWiFiSessions, m.LoginFrequency, m.AssignmentsMissed
FROM student s
LEFT JOIN latest l ON l.StudentID = s.StudentID
LEFT JOIN acad_latest a ON a.StudentID = s.StudentID
LEFT JOIN camp c ON c.StudentID = s.StudentID
LEFT JOIN lms m ON m.StudentID = s.StudentID
"""

TOP_SHAP_VIEW_SQL = """
SELECT e.PredictionID, p.StudentID, p.RiskLabel, e.Rank, e.FeatureName, e.SHAPValue,
       e.FeatureValue,
       CASE WHEN e.SHAPValue > 0 THEN 'Increases Risk' WHEN e.SHAPValue < 0 THEN 'Decreases Risk'
            WHEN e.SHAPValue = 0 THEN 'Neutral' END AS SHAPDirection
FROM shap_explanation e JOIN risk_prediction p ON p.PredictionID = e.PredictionID
WHERE e.Rank <= 5
ORDER BY e.PredictionID, e.Rank
"""

INTERVENTION_OUTCOMES_SQL = """
SELECT InterventionType, Outcome, count(*) AS TotalInterventions,
       count(DISTINCT StudentID) AS UniqueStudents,
       min(DateLogged) AS EarliestIntervention, max(DateLogged) AS LatestIntervention
FROM intervention_log GROUP BY InterventionType, Outcome
ORDER BY InterventionType, TotalInterventions DESC
"""

RANKED_SHAP_CTE = """
shap1 AS (
  SELECT * FROM shap_explanation
  QUALIFY row_number() OVER (PARTITION BY PredictionID, FeatureName ORDER BY ExplanationID) = 1
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY PredictionID
      ORDER BY abs(SHAPValue) DESC,
               coalesce(list_position(['NormLoginFrequency', 'NormGPAChange', 'NormAttendanceRate',
                 'NormLibraryVisits', 'NormLateNightSessions', 'NormAssignmentsMissed',
                 'NormDiningSwipes', 'NormSessionDuration'], FeatureName), 9),
               FeatureName) AS position
  FROM shap1
)"""

TOP_CONTRIBUTIONS_SQL = f"""
WITH {RANKED_SHAP_CTE.strip()}
SELECT PredictionID, CAST(position AS INTEGER) AS position, FeatureName, SHAPValue,
       CASE WHEN SHAPValue > 0 THEN 1 ELSE -1 END AS dir
FROM ranked WHERE position <= 6
"""

SHAP_SUMMARY_JSON_SQL = f"""
WITH {RANKED_SHAP_CTE.strip()},
packed AS (
  SELECT PredictionID,
         list({{'feature': FeatureName, 'shap_value': SHAPValue}} ORDER BY position) AS top_features
  FROM ranked WHERE position <= 5 GROUP BY PredictionID
)
SELECT k.PredictionID, k.top_features,
       CASE WHEN json_valid(p.SHAPSummary) THEN
         from_json(p.SHAPSummary,
                   '{{"top_features": [{{"feature": "VARCHAR", "shap_value": "DOUBLE"}}]}}').top_features
       END AS stored_top_features
FROM packed k LEFT JOIN risk_prediction p ON p.PredictionID = k.PredictionID
"""

GLOBAL_IMPORTANCE_SQL = """
WITH shap1 AS (
  SELECT * FROM shap_explanation
  QUALIFY row_number() OVER (PARTITION BY PredictionID, FeatureName ORDER BY ExplanationID) = 1
), m AS (
  SELECT FeatureName, avg(abs(SHAPValue)) AS mean_abs_shap FROM shap1 GROUP BY FeatureName
)
SELECT FeatureName, mean_abs_shap,
       CAST(row_number() OVER (ORDER BY mean_abs_shap DESC, FeatureName) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY mean_abs_shap DESC, FeatureName) <= 5 AS top5
FROM m
"""

ACTIVE_MODEL_PREDICTIONS_SQL = """
SELECT p.PredictionID, p.StudentID, p.ModelVersion, p.RiskScore, p.RiskLabel, r.Algorithm,
       r.AUC_ROC,
       CASE WHEN json_valid(r.HyperParameters) AND json_type(r.HyperParameters) = 'OBJECT' THEN
         map_from_entries(list_transform(json_keys(r.HyperParameters),
           lambda k: {'key': k, 'value': json_extract_string(r.HyperParameters, '$."' || k || '"')}))
       END AS hyperparameters
FROM risk_prediction p JOIN model_registry r ON r.ModelVersion = p.ModelVersion
WHERE r.IsActive = 1
"""

EVALUATE_CLASSIFIER_SQL = """
WITH p AS (
  SELECT ModelVersion, CAST(RiskScore AS DOUBLE) AS s,
         CASE WHEN RiskLabel = 'High' THEN 1 ELSE 0 END AS y
  FROM risk_prediction WHERE Reviewed = 1
), c AS (
  SELECT ModelVersion, count(*) AS n,
         count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp,
         count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn,
         count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn
  FROM p GROUP BY ModelVersion
), m AS (
  SELECT ModelVersion, n, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
), pairs AS (
  SELECT a.ModelVersion,
         sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS u,
         count(*) AS pn
  FROM p a JOIN p b ON a.ModelVersion = b.ModelVersion AND a.y = 1 AND b.y = 0
  GROUP BY a.ModelVersion
), thr AS (
  SELECT DISTINCT ModelVersion, s AS t FROM p
), pr AS (
  SELECT t.ModelVersion, t.t,
         (SELECT count(*) FROM p WHERE p.ModelVersion = t.ModelVersion AND p.s >= t.t AND y = 1) AS tp_at,
         (SELECT count(*) FROM p WHERE p.ModelVersion = t.ModelVersion AND p.s >= t.t) AS all_at,
         (SELECT count(*) FROM p WHERE p.ModelVersion = t.ModelVersion AND p.s = t.t AND y = 1) AS gain,
         (SELECT count(*) FROM p WHERE p.ModelVersion = t.ModelVersion AND y = 1) AS P
  FROM thr t
), ap AS (
  SELECT ModelVersion, CASE WHEN max(P) > 0 THEN sum(gain * tp_at / all_at) / max(P) END AS auc_pr
  FROM pr GROUP BY ModelVersion
)
SELECT m.ModelVersion, m.n, m.accuracy, m.precision, m.recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       pairs.u / pairs.pn AS auc_roc, ap.auc_pr
FROM m LEFT JOIN pairs USING (ModelVersion) LEFT JOIN ap USING (ModelVersion)
"""

RISK_BY_PROGRAMME_SQL = """
WITH cur AS (
  SELECT * FROM risk_prediction
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY PredictionDate DESC, PredictionID DESC) = 1
)
SELECT s.Programme, s.YearOfStudy, count(*) AS students,
       count(*) FILTER (WHERE RiskLabel = 'High') AS high,
       count(*) FILTER (WHERE RiskLabel = 'Medium') AS medium,
       count(*) FILTER (WHERE RiskLabel = 'Low') AS low,
       avg(CAST(RiskScore AS DOUBLE)) AS mean_score,
       avg(CASE WHEN Reviewed = 1 THEN 1.0 ELSE 0.0 END) AS reviewed_share
FROM cur JOIN student s USING (StudentID)
GROUP BY s.Programme, s.YearOfStudy
"""

COUNSELLOR_CASELOAD_SQL = """
SELECT c.CounsellorID, c.FullName, c.IsActive,
       count(l.LogID) AS interventions, count(DISTINCT l.StudentID) AS students,
       count(l.LogID) FILTER (WHERE l.FollowUpDate IS NOT NULL AND l.Outcome IS NULL) AS open_follow_ups,
       count(l.LogID) FILTER (WHERE l.FollowUpDate IS NOT NULL AND l.Outcome IS NULL
                               AND l.FollowUpDate < DATE '2027-01-01') AS overdue,
       max(l.DateLogged) AS last_logged
FROM counsellor c LEFT JOIN intervention_log l ON l.CounsellorID = c.CounsellorID
GROUP BY c.CounsellorID, c.FullName, c.IsActive
"""

REVIEW_TURNAROUND_SQL = """
WITH p AS (
  SELECT ModelVersion, RiskLabel,
         epoch_us(ReviewedAt - PredictionDate) / 3600000000.0 AS h
  FROM risk_prediction WHERE Reviewed = 1 AND ReviewedAt IS NOT NULL
)
SELECT ModelVersion, RiskLabel, count(*) AS reviews, quantile_cont(h, 0.5) AS median_hours,
       max(h) AS max_hours
FROM p GROUP BY ModelVersion, RiskLabel
"""

MODEL_VERSION_MONTHLY_SQL = """
SELECT p.ModelVersion, CAST(date_trunc('month', p.PredictionDate) AS DATE) AS month,
       count(*) AS predictions, avg(CAST(p.RiskScore AS DOUBLE)) AS mean_score,
       count(*) FILTER (WHERE p.RiskLabel = 'High') / count(*) AS high_share,
       any_value(r.IsActive) AS is_active
FROM risk_prediction p LEFT JOIN model_registry r ON r.ModelVersion = p.ModelVersion
GROUP BY 1, 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH f AS (
  SELECT 'lms_activity' AS table_name, CAST(WeekOf + INTERVAL 7 DAY AS DATE) AS fd, RecordedAt
  FROM (SELECT DISTINCT * FROM lms_activity)
  UNION ALL
  SELECT 'campus_behaviour', CAST(RecordDate + INTERVAL 1 DAY AS DATE), RecordedAt
  FROM (SELECT DISTINCT * FROM campus_behaviour)
  UNION ALL
  SELECT 'academic_record',
         CASE WHEN regexp_full_match(Semester, '[0-9]{4}-S1') THEN make_date(CAST(left(Semester, 4) AS INTEGER), 6, 30)
              WHEN regexp_full_match(Semester, '[0-9]{4}-S2') THEN make_date(CAST(left(Semester, 4) AS INTEGER), 12, 31) END,
         RecordedAt
  FROM (SELECT DISTINCT * FROM academic_record)
)
SELECT table_name, CAST(date_trunc('month', fd) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(RecordedAt AS DATE) - fd > 14) AS late_rows,
       CAST(max(CAST(RecordedAt AS DATE) - fd) AS INTEGER) AS max_delay_days
FROM f WHERE fd IS NOT NULL GROUP BY 1, 2
"""

PROGRAMME_SEMESTER_GPA_SQL = f"""
WITH {ACADEMIC_DEDUPED_CTE.strip()}
SELECT s.Programme, a.Semester, count(*) AS students, avg(CAST(a.GPA AS DOUBLE)) AS mean_gpa,
       avg(CASE WHEN a.AcademicStanding IN ('Academic Probation', 'Suspended') THEN 1.0 ELSE 0.0 END)
         AS at_risk_share,
       avg(CASE WHEN a.GPAChange < -0.5 THEN 1.0 ELSE 0.0 END) AS decline_share
FROM acad a JOIN student s ON s.StudentID = a.StudentID
GROUP BY s.Programme, a.Semester
"""

HIGH_RISK_WITHOUT_INTERVENTION_SQL = """
WITH latest AS (
  SELECT * FROM risk_prediction p
  WHERE PredictionDate = (SELECT max(PredictionDate) FROM risk_prediction q
                          WHERE q.StudentID = p.StudentID)
    AND RiskLabel = 'High'
)
SELECT PredictionID, StudentID, RiskScore, PredictionDate,
       CAST(DATE '2027-01-01' - CAST(PredictionDate AS DATE) AS INTEGER) AS days_waiting
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM intervention_log i
                  WHERE i.StudentID = l.StudentID AND i.DateLogged >= l.PredictionDate)
"""

RISK_SCORE_AND_TIER_SQL = """
WITH w AS (
  SELECT PredictionID, 1 + PredictionID % 7 AS wl, PredictionID % 5 AS wm, PredictionID % 3 AS wh
  FROM risk_prediction
), p AS (
  SELECT PredictionID, wl / (wl + wm + wh) AS p_low, wm / (wl + wm + wh) AS p_medium,
         wh / (wl + wm + wh) AS p_high
  FROM w
), r AS (
  SELECT *, CASE WHEN p_high + 0.5 * p_medium < 0 THEN 0.0
                 WHEN p_high + 0.5 * p_medium > 1 THEN 1.0
                 ELSE p_high + 0.5 * p_medium END AS risk
  FROM p
)
SELECT PredictionID, p_low, p_medium, p_high, risk,
       CASE WHEN risk >= 0.7 THEN 'high' WHEN risk >= 0.4 THEN 'medium' ELSE 'low' END AS tier,
       CASE WHEN p_low >= p_medium AND p_low >= p_high THEN 'low'
            WHEN p_medium >= p_high THEN 'medium' ELSE 'high' END AS prediction
FROM r
"""

INTERVENTION_EFFECT_SQL = """
SELECT l.LogID, l.StudentID, l.InterventionType, l.DateLogged,
       CAST(p.RiskScore AS DOUBLE) AS score_before,
       CAST(n.RiskScore AS DOUBLE) AS score_after,
       CAST(n.RiskScore - p.RiskScore AS DOUBLE) AS score_change,
       CAST(CAST(n.PredictionDate AS DATE) - CAST(l.DateLogged AS DATE) AS INTEGER)
         AS days_to_next_prediction
FROM intervention_log l
JOIN risk_prediction p ON p.PredictionID = l.PredictionID
LEFT JOIN LATERAL (
  SELECT q.RiskScore, q.PredictionDate FROM risk_prediction q
  WHERE q.StudentID = l.StudentID AND q.PredictionDate > l.DateLogged
  ORDER BY q.PredictionDate, q.PredictionID LIMIT 1
) n ON true
"""

ATTENDANCE_DROP_ALERT_SQL = f"""
WITH {CAMPUS_SEMESTER_CTE.strip()},
s AS (
  SELECT StudentID, Semester, AvgAttendanceRate,
         lag(Semester) OVER (PARTITION BY StudentID ORDER BY Semester) AS PreviousSemester,
         lag(AvgAttendanceRate) OVER (PARTITION BY StudentID ORDER BY Semester) AS prev
  FROM campus_sem
)
SELECT StudentID, Semester, PreviousSemester, prev AS previous_attendance,
       AvgAttendanceRate AS attendance, prev - AvgAttendanceRate AS drop_points
FROM s WHERE prev - AvgAttendanceRate > 10
"""
