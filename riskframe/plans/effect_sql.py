"""Reference SQL (DuckDB dialect) for the jobs in ``effect_jobs``."""

MATCHED_INTERVENTION_EFFECT_SQL = """
WITH followed AS (
  SELECT PredictionID, StudentID, ModelVersion, RiskScore, PredictionDate,
         lead(PredictionDate) OVER s AS until, lead(RiskScore) OVER s - RiskScore AS change
  FROM risk_prediction
  WINDOW s AS (PARTITION BY StudentID ORDER BY PredictionDate, PredictionID)
  QUALIFY until IS NOT NULL
),
treated AS (
  SELECT f.*, l.InterventionType FROM followed f JOIN intervention_log l USING (PredictionID)
  WHERE l.DateLogged >= f.PredictionDate AND l.DateLogged < f.until
  QUALIFY row_number() OVER (PARTITION BY f.PredictionID ORDER BY l.DateLogged, l.LogID) = 1
),
comparable AS (
  SELECT * FROM followed
  WHERE StudentID NOT IN (SELECT StudentID FROM intervention_log)
    AND StudentID NOT IN (SELECT p.StudentID FROM risk_prediction p
                          JOIN intervention_log l USING (PredictionID))
),
pair AS (
  SELECT t.InterventionType, t.RiskScore, t.change, c.PredictionID AS match_id,
         c.RiskScore AS match_score, c.change AS match_change
  FROM treated t LEFT JOIN comparable c
    ON c.ModelVersion = t.ModelVersion AND round(abs(c.RiskScore - t.RiskScore), 4) <= 0.05
  QUALIFY row_number() OVER (PARTITION BY t.PredictionID
                             ORDER BY round(abs(c.RiskScore - t.RiskScore), 4), c.PredictionID) = 1
)
SELECT InterventionType, count(*), count(match_id), avg(change) FILTER (match_id IS NOT NULL),
       avg(match_change), avg(change - match_change), avg(RiskScore - match_score)
FROM pair GROUP BY InterventionType
"""
