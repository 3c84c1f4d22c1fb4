"""Reference SQL (DuckDB dialect) for the panel jobs in ``panel_jobs``.

Each ``<JOB>_SQL`` states, over the raw tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. Shared pieces are composed from the CTE constants below.
"""

SEMESTER = ("CAST(year({d}) AS VARCHAR) || CASE WHEN month({d}) <= 6 "
            "THEN '-S1' ELSE '-S2' END")

LMS_SEMESTER_CTE = f"""
lms_week AS (
  SELECT * FROM lms_activity
  QUALIFY row_number() OVER (PARTITION BY StudentID, WeekOf ORDER BY ActivityID) = 1
),
lms_sem AS (
  SELECT StudentID, {SEMESTER.format(d='WeekOf')} AS Semester,
         avg(LoginFrequency) AS AvgLoginFrequency,
         CAST(sum(AssignmentsMissed) AS BIGINT) AS TotalMissed,
         CAST(sum(AssignmentsSubmitted) AS BIGINT) AS TotalSubmitted,
         avg(ForumParticipation) AS AvgForumActivity,
         avg(SessionDurationAvg) AS AvgSessionDuration,
         CAST(sum(ResourceDownloads) AS BIGINT) AS TotalDownloads,
         CAST(sum(QuizAttempts) AS BIGINT) AS TotalQuizAttempts
  FROM lms_week GROUP BY 1, 2
)"""

CAMPUS_SEMESTER_CTE = f"""
campus_day AS (
  SELECT * FROM campus_behaviour
  QUALIFY row_number() OVER (PARTITION BY StudentID, RecordDate ORDER BY BehaviourID) = 1
),
campus_sem AS (
  SELECT StudentID, {SEMESTER.format(d='RecordDate')} AS Semester,
         avg(AttendanceRate) AS AvgAttendanceRate,
         avg(LibraryVisits) AS AvgLibraryVisits,
         avg(DiningSwipes) AS AvgDiningSwipes,
         avg(LateNightWiFiSessions) AS AvgLateNightSessions,
         avg(RecreationFacilityUse) AS AvgRecreationUse
  FROM campus_day GROUP BY 1, 2
)"""

LATEST_LABEL_CTE = """
label AS (
  SELECT StudentID, RiskLabel FROM risk_prediction WHERE Reviewed = 1
  QUALIFY row_number() OVER (PARTITION BY StudentID
                             ORDER BY PredictionDate DESC, PredictionID DESC) = 1
)"""

ACADEMIC_DEDUPED_CTE = """
acad AS (
  SELECT * FROM academic_record
  QUALIFY row_number() OVER (PARTITION BY StudentID, Semester ORDER BY RecordID) = 1
)"""

PANEL_CTE = f"""
{ACADEMIC_DEDUPED_CTE.strip()},
{LMS_SEMESTER_CTE.strip()},
{CAMPUS_SEMESTER_CTE.strip()},
{LATEST_LABEL_CTE.strip()},
panel AS (
  SELECT a.RecordID, a.StudentID, a.Semester, a.GPA, a.GPAChange, a.CoursesPassed,
         a.CoursesFailed, a.CoursesWithdrawn, a.CreditCompletion, a.AcademicStanding,
         l.AvgLoginFrequency, l.TotalMissed, l.TotalSubmitted, l.AvgForumActivity,
         l.AvgSessionDuration, l.TotalDownloads, l.TotalQuizAttempts,
         c.AvgAttendanceRate, c.AvgLibraryVisits, c.AvgDiningSwipes,
         c.AvgLateNightSessions, c.AvgRecreationUse,
         s.Programme, s.YearOfStudy, s.Gender, s.EnrolmentStatus, lb.RiskLabel
  FROM acad a
  LEFT JOIN lms_sem l ON l.StudentID = a.StudentID AND l.Semester = a.Semester
  LEFT JOIN campus_sem c ON c.StudentID = a.StudentID AND c.Semester = a.Semester
  LEFT JOIN student s ON s.StudentID = a.StudentID
  JOIN label lb ON lb.StudentID = a.StudentID
  WHERE lb.RiskLabel IS NOT NULL
)"""

NUM15 = ["AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
         "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts", "GPA", "GPAChange",
         "CreditCompletion", "AvgAttendanceRate", "AvgLibraryVisits", "AvgDiningSwipes",
         "AvgLateNightSessions", "AvgRecreationUse"]

SCAN_SOURCE_TABLES_SQL = """
SELECT 'student' AS table_name, count(*) AS row_count FROM student
UNION ALL SELECT 'lms_activity', count(*) FROM lms_activity
UNION ALL SELECT 'academic_record', count(*) FROM academic_record
UNION ALL SELECT 'campus_behaviour', count(*) FROM campus_behaviour
UNION ALL SELECT 'reviewed_predictions', count(*) FROM risk_prediction WHERE Reviewed = 1
"""

LMS_BY_SEMESTER_SQL = f"WITH {LMS_SEMESTER_CTE.strip()} SELECT * FROM lms_sem"

CAMPUS_BY_SEMESTER_SQL = f"WITH {CAMPUS_SEMESTER_CTE.strip()} SELECT * FROM campus_sem"

LATEST_LABEL_SQL = f"WITH {LATEST_LABEL_CTE.strip()} SELECT StudentID, RiskLabel FROM label"

STUDENT_SEMESTER_PANEL_SQL = f"WITH {PANEL_CTE.strip()} SELECT * FROM panel"

DEDUPE_PANEL_SQL = f"WITH {ACADEMIC_DEDUPED_CTE.strip()} SELECT * FROM acad"

GPA_CHANGE_SQL = f"""
WITH {ACADEMIC_DEDUPED_CTE.strip()}
SELECT StudentID, Semester, GPA,
       CAST(GPA - lag(GPA) OVER (PARTITION BY StudentID ORDER BY Semester) AS DECIMAL(4,2))
         AS GPAChange
FROM acad
"""

CREDIT_COMPLETION_SQL = """
SELECT RecordID, StudentID, Semester,
       CASE WHEN CoursesPassed + CoursesFailed + CoursesWithdrawn = 0 THEN 100.0
            ELSE round_even(100.0 * CAST(CoursesPassed AS DOUBLE)
                 / CAST(CoursesPassed + CoursesFailed + CoursesWithdrawn AS DOUBLE) * 100, 0) / 100 END
         AS CreditCompletion,
       CreditCompletion AS StoredCompletion
FROM (SELECT DISTINCT * FROM academic_record)
"""

ACADEMIC_STANDING_SQL = """
SELECT RecordID, GPA,
       CASE WHEN GPA >= 2 THEN 'Good Standing' WHEN GPA >= 1 THEN 'Academic Probation'
            ELSE 'Suspended' END AS DerivedStanding,
       AcademicStanding AS StoredStanding,
       coalesce(AcademicStanding = CASE WHEN GPA >= 2 THEN 'Good Standing'
                WHEN GPA >= 1 THEN 'Academic Probation' ELSE 'Suspended' END, false) AS Matches
FROM (SELECT DISTINCT * FROM academic_record)
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {PANEL_CTE.strip()},
med AS (SELECT {', '.join(f'quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}' for c in NUM15)} FROM panel)
SELECT RecordID, {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in NUM15)}
FROM panel, med
"""

IMPUTE_MODE_SQL = f"""
WITH {PANEL_CTE.strip()},
modes AS (
  SELECT
    (SELECT Gender FROM panel WHERE Gender IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, Gender LIMIT 1) AS mg,
    (SELECT AcademicStanding FROM panel WHERE AcademicStanding IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, AcademicStanding LIMIT 1) AS ma,
    (SELECT EnrolmentStatus FROM panel WHERE EnrolmentStatus IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, EnrolmentStatus LIMIT 1) AS me
)
SELECT RecordID, coalesce(Gender, mg) AS Gender, coalesce(AcademicStanding, ma) AS AcademicStanding,
       coalesce(EnrolmentStatus, me) AS EnrolmentStatus
FROM panel, modes
"""

OUT6 = ["AvgLoginFrequency", "TotalMissed", "AvgSessionDuration",
        "AvgLateNightSessions", "AvgAttendanceRate", "GPA"]

CAP_OUTLIERS_SQL = f"""
WITH {PANEL_CTE.strip()},
med AS (SELECT {', '.join(f'quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}' for c in OUT6)} FROM panel),
imp AS (SELECT RecordID, {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in OUT6)}
        FROM panel, med),
q AS (SELECT {', '.join(f'quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}' for c in OUT6)}
      FROM imp)
SELECT RecordID, {', '.join(
    f'''CASE WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c})
             WHEN {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c})
             ELSE {c} END AS {c}''' for c in OUT6)}
FROM imp, q
"""

BEHAVIOUR_FLAGS_SQL = f"""
WITH {PANEL_CTE.strip()}
SELECT RecordID,
       CASE WHEN GPAChange < -0.5 THEN 1 ELSE 0 END AS AcademicDeclineFlag,
       CASE WHEN AvgAttendanceRate < 50 AND AvgDiningSwipes < 5 AND AvgLibraryVisits < 1
            THEN 1 ELSE 0 END AS SocialWithdrawalFlag,
       CASE WHEN AvgLoginFrequency < 2 AND TotalMissed > 3 AND AvgSessionDuration < 10
            THEN 1 ELSE 0 END AS DigitalDisengagementFlag
FROM panel
"""

ENGAGEMENT_CTE = """
mx AS (
  SELECT CASE WHEN coalesce(max(AvgLoginFrequency), 0) = 0 THEN 1 ELSE max(AvgLoginFrequency) END AS ml,
         CASE WHEN coalesce(max(AvgLibraryVisits), 0) = 0 THEN 1 ELSE max(AvgLibraryVisits) END AS mb,
         CASE WHEN coalesce(max(AvgDiningSwipes), 0) = 0 THEN 1 ELSE max(AvgDiningSwipes) END AS md,
         CASE WHEN coalesce(max(TotalSubmitted), 0) = 0 THEN 1 ELSE max(TotalSubmitted) END AS ms
  FROM panel
)"""

ENGAGEMENT_EXPR = """round_even((0.25 * (AvgLoginFrequency / ml) + 0.30 * AvgAttendanceRate / 100.0
   + 0.15 * (AvgLibraryVisits / mb) + 0.15 * (AvgDiningSwipes / md)
   + 0.15 * (CAST(TotalSubmitted AS DOUBLE) / ms)) * 10000, 0) / 10000"""

ENGAGEMENT_SCORE_SQL = f"""
WITH {PANEL_CTE.strip()}, {ENGAGEMENT_CTE.strip()}
SELECT RecordID, {ENGAGEMENT_EXPR} AS EngagedBehaviourScore
FROM panel, mx
"""

RATIO_EXPRS = """
round_even(CASE WHEN TotalSubmitted + TotalMissed = 0 THEN 0.0
     ELSE CAST(TotalSubmitted AS DOUBLE) / (TotalSubmitted + TotalMissed) END * 10000, 0) / 10000
  AS AssignmentCompletionRate,
round_even(CASE WHEN AvgLoginFrequency + 1 = 0 THEN NULL
     ELSE AvgLateNightSessions / (AvgLoginFrequency + 1) END * 10000, 0) / 10000 AS LateNightRatio"""

ACTIVITY_RATIOS_SQL = f"""
WITH {PANEL_CTE.strip()}
SELECT RecordID, {RATIO_EXPRS}
FROM panel
"""

GPA_TIER_EXPR = """CASE WHEN GPA < 0 OR GPA > 4.01 THEN NULL WHEN GPA <= 1.5 THEN 4
     WHEN GPA <= 2 THEN 3 WHEN GPA <= 2.5 THEN 2 WHEN GPA <= 3 THEN 1 ELSE 0 END"""

GPA_TIER_SQL = f"""
WITH {PANEL_CTE.strip()}
SELECT RecordID, GPA, {GPA_TIER_EXPR} AS GPATier FROM panel
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {PANEL_CTE.strip()},
vocab AS (
  SELECT DISTINCT 'Gender' AS col, Gender AS v FROM panel WHERE Gender IS NOT NULL
  UNION ALL SELECT DISTINCT 'Programme', Programme FROM panel WHERE Programme IS NOT NULL
  UNION ALL SELECT DISTINCT 'AcademicStanding', AcademicStanding FROM panel
    WHERE AcademicStanding IS NOT NULL
)
SELECT p.RecordID, vocab.col || '_' || vocab.v AS feature,
       CASE WHEN (vocab.col = 'Gender' AND p.Gender = vocab.v)
              OR (vocab.col = 'Programme' AND p.Programme = vocab.v)
              OR (vocab.col = 'AcademicStanding' AND p.AcademicStanding = vocab.v)
            THEN 1 ELSE 0 END AS value
FROM panel p, vocab
"""

ENCODE_STATUS_AND_TARGET_SQL = f"""
WITH {PANEL_CTE.strip()}
SELECT RecordID,
       CASE WHEN EnrolmentStatus = 'Active' THEN 1 ELSE 0 END AS IsActiveStudent,
       CASE WHEN RiskLabel = 'High' THEN 1 ELSE 0 END AS RiskBinary,
       CASE RiskLabel WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS RiskMulticlass
FROM panel
"""

CONT18 = NUM15 + ["EngagedBehaviourScore", "AssignmentCompletionRate", "LateNightRatio"]

MINMAX_SCALE_SQL = f"""
WITH {PANEL_CTE.strip()}, {ENGAGEMENT_CTE.strip()},
derived AS (
  SELECT panel.*, {ENGAGEMENT_EXPR} AS EngagedBehaviourScore, {RATIO_EXPRS}
  FROM panel, mx
),
sel AS (SELECT RecordID, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in CONT18)} FROM derived),
longf AS (
  SELECT RecordID, unnest([{', '.join(f"'{c}'" for c in CONT18)}]) AS feature,
         unnest([{', '.join(CONT18)}]) AS x
  FROM sel
),
b AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM longf GROUP BY feature)
SELECT RecordID, longf.feature,
       CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS scaled
FROM longf JOIN b USING (feature)
"""

FILTER_REVIEWED_LABELS_SQL = """
SELECT StudentID, RiskLabel, PredictionDate, PredictionID FROM risk_prediction WHERE Reviewed = 1
"""

DROP_UNLABELLED_SQL = STUDENT_SEMESTER_PANEL_SQL

SEMESTER_BUCKET_SQL = f"""
SELECT fact_date, {SEMESTER.format(d='fact_date')} AS Semester
FROM (SELECT WeekOf AS fact_date FROM lms_activity UNION SELECT RecordDate FROM campus_behaviour)
"""

OUTLIERS_CAPPED_SQL = f"""
WITH {PANEL_CTE.strip()},
med AS (SELECT {', '.join(f'quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}' for c in OUT6)} FROM panel),
imp AS (SELECT {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in OUT6)} FROM panel, med),
q AS (SELECT {', '.join(f'quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}' for c in OUT6)}
      FROM imp)
""" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c})
       OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c})) AS values_capped FROM imp, q""" for c in OUT6)
