"""Reference SQL (DuckDB dialect) for the monitoring jobs in ``monitoring_jobs``."""

from riskframe.operators.panel import CAMPUS_MEASURES, LMS_MEASURES
from riskframe.plans import panel_sql


def _known(table: str, day: str, key: str) -> str:
    return f"""
  SELECT p.PredictionID, f.* FROM risk_prediction p JOIN {table} f ON f.StudentID = p.StudentID
  WHERE p.Reviewed = 1 AND f.RecordedAt <= p.PredictionDate
    AND f.{day} BETWEEN CAST(p.PredictionDate AS DATE) - 28 AND CAST(p.PredictionDate AS DATE) - 1
  QUALIFY row_number() OVER (PARTITION BY p.PredictionID, f.{day}
                             ORDER BY f.RecordedAt DESC, f.{key} DESC) = 1"""


FEATURES_AS_OF_PREDICTION_SQL = f"""
WITH l AS ({_known('lms_activity', 'WeekOf', 'ActivityID')}),
c AS ({_known('campus_behaviour', 'RecordDate', 'BehaviourID')}),
a AS (
  SELECT p.PredictionID, r.GPA FROM risk_prediction p JOIN academic_record r USING (StudentID)
  WHERE r.RecordedAt <= p.PredictionDate
  QUALIFY row_number() OVER (PARTITION BY p.PredictionID
                             ORDER BY upper(r.Semester) DESC, r.RecordedAt DESC, r.RecordID DESC) = 1
)
SELECT PredictionID, StudentID, PredictionDate,
       (SELECT avg(LoginFrequency) FROM l WHERE l.PredictionID = p.PredictionID),
       (SELECT sum(AssignmentsMissed) FROM l WHERE l.PredictionID = p.PredictionID),
       (SELECT avg(SessionDurationAvg) FROM l WHERE l.PredictionID = p.PredictionID),
       (SELECT avg(AttendanceRate) FROM c WHERE c.PredictionID = p.PredictionID),
       (SELECT sum(LibraryVisits) FROM c WHERE c.PredictionID = p.PredictionID),
       (SELECT GPA FROM a WHERE a.PredictionID = p.PredictionID), RiskLabel
FROM risk_prediction p WHERE Reviewed = 1
"""

OUTCOME_CTE = """
grade AS (
  SELECT StudentID, upper(Semester) AS semester,
         GPA < 2 OR coalesce(GPAChange < -0.5, false) AS adverse
  FROM academic_record
  QUALIFY row_number() OVER (PARTITION BY StudentID, upper(Semester)
                             ORDER BY RecordedAt DESC, RecordID DESC) = 1
),
judged AS (
  SELECT p.*, g.adverse FROM risk_prediction p
  LEFT JOIN grade g ON g.StudentID = p.StudentID AND g.semester =
    CASE WHEN month(PredictionDate) <= 6 THEN year(PredictionDate) || '-S2'
         ELSE (year(PredictionDate) + 1) || '-S1' END
)"""

PREDICTION_BACKTEST_SQL = f"""
WITH {OUTCOME_CTE.strip()},
n AS (
  SELECT ModelVersion, RiskLabel, count(*) AS predictions, count(adverse) AS followed,
         count(*) FILTER (adverse) AS adverse
  FROM judged GROUP BY ALL
),
v AS (
  SELECT ModelVersion, sum(adverse) / nullif(sum(followed), 0) AS rate FROM n GROUP BY ALL
)
SELECT n.*, adverse / nullif(followed, 0), adverse / nullif(followed, 0) / nullif(rate, 0)
FROM n JOIN v USING (ModelVersion)
"""

FAIRNESS_AUDIT_SQL = f"""
WITH {OUTCOME_CTE.strip()},
r AS (
  SELECT coalesce(lower(trim(RiskLabel)) = 'high', false) AS flagged, adverse, s.*,
         year(PredictionDate) - year(DateOfBirth) AS age
  FROM judged j JOIN student s ON s.StudentID = j.StudentID WHERE adverse IS NOT NULL
),
g AS (
  SELECT 'Gender' AS attribute, Gender AS group_value, flagged, adverse FROM r
  UNION ALL SELECT 'NationalityCode', NationalityCode, flagged, adverse FROM r
  UNION ALL SELECT 'YearOfStudy', CAST(YearOfStudy AS VARCHAR), flagged, adverse FROM r
  UNION ALL SELECT 'AgeBand', CASE WHEN age < 21 THEN 'under 21' WHEN age <= 24 THEN '21-24'
                                   ELSE '25 and over' END, flagged, adverse FROM r
)
SELECT attribute, group_value, count(*), avg(CAST(flagged AS INT)),
       avg(CAST(flagged AS INT)) FILTER (NOT adverse), avg(CAST(NOT flagged AS INT)) FILTER (adverse)
FROM g GROUP BY ALL
"""


def _long(cte: str, measures: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT Semester, '{m}' AS measure, CAST({m} AS DOUBLE) AS value "
                              f"FROM {cte} WHERE {m} IS NOT NULL" for m in measures)


FEATURE_DRIFT_SQL = f"""
WITH lms AS ({panel_sql.LMS_BY_SEMESTER_SQL}),
campus AS ({panel_sql.CAMPUS_BY_SEMESTER_SQL}),
v AS ({_long('lms', LMS_MEASURES)} UNION ALL {_long('campus', CAMPUS_MEASURES)}),
active AS (
  SELECT year(TrainedOn) || CASE WHEN month(TrainedOn) <= 6 THEN '-S1' ELSE '-S2' END AS Semester
  FROM model_registry WHERE IsActive = 1 ORDER BY ModelID DESC LIMIT 1
),
b AS (
  SELECT measure, value, row_number() OVER (PARTITION BY measure ORDER BY value) AS r,
         count(*) OVER (PARTITION BY measure) AS n
  FROM v SEMI JOIN active USING (Semester)
),
edge AS (
  SELECT DISTINCT measure, value AS e FROM b, range(1, 10) t(i)
  WHERE r = CAST(ceil(i * n / 10.0) AS BIGINT)
),
binned AS (
  SELECT Semester, measure, (SELECT count(*) FROM edge WHERE edge.measure = v.measure AND e < v.value) AS bin
  FROM v
),
share AS (
  SELECT Semester, measure, bin, count(*) / sum(count(*)) OVER (PARTITION BY Semester, measure) AS p
  FROM binned GROUP BY Semester, measure, bin
),
total AS (SELECT Semester, measure, count(*) AS students FROM binned GROUP BY ALL),
grid AS (
  SELECT t.*, i AS bin FROM total t, range(0, 10) r(i)
  WHERE i <= (SELECT count(*) FROM edge WHERE edge.measure = t.measure)
    AND measure IN (SELECT measure FROM b)
)
SELECT g.Semester, g.measure, g.students,
       sum((greatest(coalesce(s.p, 0), 0.0001) - greatest(coalesce(q.p, 0), 0.0001))
           * ln(greatest(coalesce(s.p, 0), 0.0001) / greatest(coalesce(q.p, 0), 0.0001))) AS psi
FROM grid g
LEFT JOIN share s ON s.Semester = g.Semester AND s.measure = g.measure AND s.bin = g.bin
LEFT JOIN (SELECT * FROM share SEMI JOIN active USING (Semester)) q
  ON q.measure = g.measure AND q.bin = g.bin
GROUP BY ALL
"""

SILENT_STUDENTS_SQL = """
WITH seen AS (
  SELECT StudentID, max(day) AS last_seen FROM (
    SELECT StudentID, WeekOf AS day FROM lms_activity WHERE LoginFrequency > 0
    UNION ALL
    SELECT StudentID, RecordDate FROM campus_behaviour
    WHERE AttendanceRate > 0 OR LibraryVisits > 0 OR DiningSwipes > 0
       OR LateNightWiFiSessions > 0 OR RecreationFacilityUse > 0 OR AccommodationSwipes > 0
  ) WHERE day < DATE '2027-01-01' GROUP BY StudentID
),
label AS (
  SELECT StudentID, RiskLabel FROM risk_prediction
  QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY PredictionDate DESC, PredictionID DESC) = 1
)
SELECT s.StudentID, FullName, last_seen, DATE '2027-01-01' - last_seen, RiskLabel
FROM student s LEFT JOIN seen USING (StudentID) LEFT JOIN label USING (StudentID)
WHERE EnrolmentStatus = 'Active' AND (last_seen IS NULL OR last_seen <= DATE '2026-12-18')
"""
