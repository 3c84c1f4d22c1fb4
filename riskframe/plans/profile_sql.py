"""Reference SQL (DuckDB dialect) for the profiling jobs in ``profile_jobs``."""

from riskframe.plans.panel_sql import (ENGAGEMENT_CTE, ENGAGEMENT_EXPR, GPA_TIER_EXPR, NUM15,
                                       PANEL_CTE, RATIO_EXPRS)

PANEL_COLUMNS = ["RecordID", "StudentID", "Semester", "GPA", "GPAChange", "CoursesPassed",
                 "CoursesFailed", "CoursesWithdrawn", "CreditCompletion", "AcademicStanding",
                 "AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
                 "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts", "AvgAttendanceRate",
                 "AvgLibraryVisits", "AvgDiningSwipes", "AvgLateNightSessions", "AvgRecreationUse",
                 "Programme", "YearOfStudy", "Gender", "EnrolmentStatus", "RiskLabel"]
HIST = ["AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
        "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts", "GPA", "GPAChange"]
BOX = ["GPA", "GPAChange", "AvgAttendanceRate", "AvgLoginFrequency", "TotalMissed",
       "AvgLateNightSessions"]

_NULLS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM panel"
    for c in PANEL_COLUMNS)

MISSING_VALUE_REPORT_SQL = f"""
WITH {PANEL_CTE.strip()},
nulls AS (
  {_NULLS}
)
SELECT column_name, null_count,
       round_even(100.0 * null_count / (SELECT count(*) FROM panel) * 100, 0) / 100 AS null_pct,
       round_even(100.0 * null_count / (SELECT count(*) FROM panel) * 100, 0) / 100 > 10 AS flagged
FROM nulls WHERE null_count > 0
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {PANEL_CTE.strip()},
c AS (SELECT RiskLabel, count(*) AS count FROM panel GROUP BY RiskLabel)
SELECT RiskLabel, count, CAST(max(count) OVER () AS DOUBLE) / min(count) OVER () AS imbalance_ratio
FROM c
"""

LONG_HIST_CTE = f"""
longv AS (
  UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in HIST)} FROM panel)
  ON {', '.join(HIST)} INTO NAME feature VALUE value
)"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH {PANEL_CTE.strip()}, {LONG_HIST_CTE.strip()},
st AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM longv GROUP BY feature),
b AS (
  SELECT v.feature, CASE WHEN hi = lo THEN 1
                         ELSE (SELECT max(i) FROM range(1, 31) e(i)
                               WHERE i = 1 OR value >= lo + (i - 1) * ((hi - lo) / 30.0)) END AS bin,
         count(*) AS count
  FROM longv v JOIN st USING (feature) GROUP BY 1, 2
),
grid AS (
  SELECT feature, lo, hi, CAST(i AS INTEGER) AS bin FROM st, range(1, 31) r(i)
  WHERE hi > lo OR i = 1
)
SELECT g.feature, g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 30.0) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 30.0) END AS upper,
       coalesce(b.count, 0) AS count
FROM grid g LEFT JOIN b ON b.feature = g.feature AND b.bin = g.bin
"""

FEATURE_DENSITY_SQL = f"""
WITH {PANEL_CTE.strip()}, {LONG_HIST_CTE.strip()},
st AS (
  SELECT feature, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
  FROM longv GROUP BY feature HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
grid AS (
  SELECT feature, n, s * pow(CAST(n AS DOUBLE), -0.2) AS h, CAST(i AS INTEGER) AS point,
         lo + (i - 1) * (hi - lo) / 199.0 AS x
  FROM st, range(1, 201) r(i)
)
SELECT g.feature, g.point, g.x,
       sum(exp(-pow((g.x - v.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN longv v ON v.feature = g.feature
GROUP BY g.feature, g.point, g.x, g.n, g.h
"""

_PAIRS = [(NUM15[i], NUM15[j]) for i in range(len(NUM15)) for j in range(i)]

CORRELATION_MATRIX_SQL = f"""
WITH {PANEL_CTE.strip()}
""" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
       CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0
            THEN regr_sxy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))
                 / sqrt(regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)))
       END AS correlation FROM panel""" for a, b in _PAIRS)

BOX_STATS_BY_LABEL_SQL = f"""
WITH {PANEL_CTE.strip()},
longv AS (
  UNPIVOT (SELECT RiskLabel, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in BOX)} FROM panel)
  ON {', '.join(BOX)} INTO NAME feature VALUE value
),
q AS (
  SELECT RiskLabel, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM longv GROUP BY 1, 2
),
w AS (
  SELECT q.RiskLabel, q.feature, q1, median, q3,
         min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q JOIN longv v ON v.RiskLabel = q.RiskLabel AND v.feature = q.feature
  GROUP BY 1, 2, 3, 4, 5
)
SELECT w.*, (SELECT count(*) FROM longv v WHERE v.RiskLabel = w.RiskLabel AND v.feature = w.feature
             AND (v.value < w.lower_whisker OR v.value > w.upper_whisker)) AS outliers
FROM w
"""

_SUMMARY = NUM15 + ["EngagedBehaviourScore", "AssignmentCompletionRate", "LateNightRatio",
                    "GPATier", "AcademicDeclineFlag", "SocialWithdrawalFlag",
                    "DigitalDisengagementFlag"]


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000, 0) / 10000"


SUMMARY_STATISTICS_SQL = f"""
WITH {PANEL_CTE.strip()}, {ENGAGEMENT_CTE.strip()},
d AS (
  SELECT panel.*, {ENGAGEMENT_EXPR} AS EngagedBehaviourScore, {RATIO_EXPRS},
         {GPA_TIER_EXPR} AS GPATier,
         CASE WHEN GPAChange < -0.5 THEN 1 ELSE 0 END AS AcademicDeclineFlag,
         CASE WHEN AvgAttendanceRate < 50 AND AvgDiningSwipes < 5 AND AvgLibraryVisits < 1
              THEN 1 ELSE 0 END AS SocialWithdrawalFlag,
         CASE WHEN AvgLoginFrequency < 2 AND TotalMissed > 3 AND AvgSessionDuration < 10
              THEN 1 ELSE 0 END AS DigitalDisengagementFlag
  FROM panel, mx
),
longv AS (
  UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _SUMMARY)} FROM d)
  ON {', '.join(_SUMMARY)} INTO NAME feature VALUE value
)
SELECT feature, count(*) AS count, {_r4('avg(value)')} AS mean,
       CASE WHEN count(*) >= 2 THEN {_r4('stddev_samp(value)')} END AS std,
       {_r4('min(value)')} AS min, {_r4('quantile_cont(value, 0.25)')} AS p25,
       {_r4('quantile_cont(value, 0.5)')} AS p50, {_r4('quantile_cont(value, 0.75)')} AS p75,
       {_r4('max(value)')} AS max
FROM longv GROUP BY feature
"""

FLAG_RATES_SQL = f"""
WITH {PANEL_CTE.strip()},
f AS (
  SELECT CASE WHEN GPAChange < -0.5 THEN 1 ELSE 0 END AS a,
         CASE WHEN AvgAttendanceRate < 50 AND AvgDiningSwipes < 5 AND AvgLibraryVisits < 1
              THEN 1 ELSE 0 END AS s,
         CASE WHEN AvgLoginFrequency < 2 AND TotalMissed > 3 AND AvgSessionDuration < 10
              THEN 1 ELSE 0 END AS d
  FROM panel
)
SELECT 'AcademicDeclineFlag' AS flag, count(*) AS rows, CAST(sum(a) AS BIGINT) AS flagged,
       100.0 * sum(a) / count(*) AS rate_pct FROM f
UNION ALL SELECT 'SocialWithdrawalFlag', count(*), CAST(sum(s) AS BIGINT), 100.0 * sum(s) / count(*) FROM f
UNION ALL SELECT 'DigitalDisengagementFlag', count(*), CAST(sum(d) AS BIGINT), 100.0 * sum(d) / count(*) FROM f
"""
