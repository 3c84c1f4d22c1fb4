"""Reference SQL (DuckDB dialect) for the activity jobs in ``activity_jobs``."""

WITHDRAWAL_SPELLS_SQL = """
WITH week AS (
  SELECT StudentID, WeekOf, LoginFrequency FROM lms_activity
  WHERE StudentID IN (SELECT StudentID FROM student)
  QUALIFY row_number() OVER (PARTITION BY StudentID, WeekOf
                             ORDER BY RecordedAt DESC, ActivityID DESC) = 1
),
low AS (
  SELECT w.StudentID, w.WeekOf, avg(h.LoginFrequency) AS habit
  FROM week w JOIN week h ON h.StudentID = w.StudentID
    AND h.WeekOf BETWEEN w.WeekOf - 56 AND w.WeekOf - 7
  GROUP BY w.StudentID, w.WeekOf, w.LoginFrequency
  HAVING count(h.LoginFrequency) >= 4 AND w.LoginFrequency < avg(h.LoginFrequency) / 2
),
edge AS (
  SELECT l.*, NOT EXISTS (FROM low p WHERE p.StudentID = l.StudentID AND p.WeekOf = l.WeekOf - 7) AS opens,
         NOT EXISTS (FROM low n WHERE n.StudentID = l.StudentID AND n.WeekOf = l.WeekOf + 7) AS closes
  FROM low l
)
SELECT s.StudentID, s.WeekOf, (min(e.WeekOf) - s.WeekOf) // 7 + 1, s.habit,
       (SELECT p.RiskLabel FROM risk_prediction p
        WHERE p.StudentID = s.StudentID AND p.PredictionDate < s.WeekOf
        ORDER BY p.PredictionDate DESC, p.PredictionID DESC LIMIT 1)
FROM edge s JOIN edge e ON e.StudentID = s.StudentID AND e.closes AND e.WeekOf >= s.WeekOf
  AND (e.WeekOf - s.WeekOf) % 7 = 0
WHERE s.opens
GROUP BY s.StudentID, s.WeekOf, s.habit
"""
