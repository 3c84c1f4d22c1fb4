"""Semester aggregates and the student-by-semester panel.

The panel is the unit of analysis for profiling, cleaning and model
preparation: one academic record per student and semester, with that
semester's learning-platform and campus aggregates, the student's attributes
and the label of their last reviewed prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import semester_of
from riskframe.operators.facts import first_per_key, first_per_student_key, latest_label

# The fifteen numeric panel measures, in their reporting order.
NUM15 = [
    "AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
    "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts", "GPA", "GPAChange",
    "CreditCompletion", "AvgAttendanceRate", "AvgLibraryVisits", "AvgDiningSwipes",
    "AvgLateNightSessions", "AvgRecreationUse",
]
DERIVED3 = ["EngagedBehaviourScore", "AssignmentCompletionRate", "LateNightRatio"]
# The eighteen continuous features that are min-max scaled.
CONT18 = NUM15 + DERIVED3
# Categorical panel columns filled with their most frequent value.
CAT3 = ["Gender", "AcademicStanding", "EnrolmentStatus"]
# Outlier-prone measures clipped to the interquartile fences.
OUT6 = ["AvgLoginFrequency", "TotalMissed", "AvgSessionDuration",
        "AvgLateNightSessions", "AvgAttendanceRate", "GPA"]

ACADEMIC_COLUMNS = ["RecordID", "StudentID", "Semester", "GPA", "GPAChange", "CoursesPassed",
                    "CoursesFailed", "CoursesWithdrawn", "CreditCompletion", "AcademicStanding"]
LMS_MEASURES = ["AvgLoginFrequency", "TotalMissed", "TotalSubmitted", "AvgForumActivity",
                "AvgSessionDuration", "TotalDownloads", "TotalQuizAttempts"]
CAMPUS_MEASURES = ["AvgAttendanceRate", "AvgLibraryVisits", "AvgDiningSwipes",
                   "AvgLateNightSessions", "AvgRecreationUse"]
STUDENT_ATTRIBUTES = ["Programme", "YearOfStudy", "Gender", "EnrolmentStatus"]
PANEL_COLUMNS = (ACADEMIC_COLUMNS + LMS_MEASURES + CAMPUS_MEASURES
                 + STUDENT_ATTRIBUTES + ["RiskLabel"])


def dedupe_academic(academic: DataFrame) -> DataFrame:
    """One academic row per (StudentID, Semester): the smallest RecordID."""
    return first_per_key(academic, ["StudentID", "Semester"], "RecordID")


def lms_by_semester(lms: DataFrame) -> DataFrame:
    """Weekly platform activity rolled up per student and semester.

    Of rows sharing (StudentID, WeekOf) only the smallest ActivityID counts.
    Means are unweighted over non-null weeks; counts are summed.
    """
    weekly = first_per_student_key(
        lms.select("ActivityID", "StudentID", "WeekOf", semester_of("WeekOf").alias("Semester"),
                   "LoginFrequency", "AssignmentsSubmitted", "AssignmentsMissed",
                   "ForumParticipation", "SessionDurationAvg", "ResourceDownloads", "QuizAttempts"),
        "WeekOf", "ActivityID", "Semester")
    return (weekly.groupBy("StudentID", "Semester")
            .agg(F.avg(F.col("LoginFrequency").cast("double")).alias("AvgLoginFrequency"),
                 F.sum(F.col("AssignmentsMissed").cast("long")).alias("TotalMissed"),
                 F.sum(F.col("AssignmentsSubmitted").cast("long")).alias("TotalSubmitted"),
                 F.avg(F.col("ForumParticipation").cast("double")).alias("AvgForumActivity"),
                 F.avg("SessionDurationAvg").alias("AvgSessionDuration"),
                 F.sum(F.col("ResourceDownloads").cast("long")).alias("TotalDownloads"),
                 F.sum(F.col("QuizAttempts").cast("long")).alias("TotalQuizAttempts")))


def campus_daily(campus: DataFrame) -> DataFrame:
    """One campus row per (StudentID, RecordDate), with its semester: the smallest BehaviourID."""
    return first_per_student_key(
        campus.select("BehaviourID", "StudentID", "RecordDate",
                      semester_of("RecordDate").alias("Semester"), "AttendanceRate", "LibraryVisits",
                      "DiningSwipes", "LateNightWiFiSessions", "RecreationFacilityUse"),
        "RecordDate", "BehaviourID", "Semester")


def campus_semester_aggregate(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("StudentID", "Semester")
            .agg(F.avg("AttendanceRate").alias("AvgAttendanceRate"),
                 F.avg(F.col("LibraryVisits").cast("double")).alias("AvgLibraryVisits"),
                 F.avg(F.col("DiningSwipes").cast("double")).alias("AvgDiningSwipes"),
                 F.avg(F.col("LateNightWiFiSessions").cast("double")).alias("AvgLateNightSessions"),
                 F.avg(F.col("RecreationFacilityUse").cast("double")).alias("AvgRecreationUse")))


def campus_by_semester(campus: DataFrame) -> DataFrame:
    """Daily campus facts rolled up to means per student and semester."""
    return campus_semester_aggregate(campus_daily(campus))


def student_semester_panel(academic: DataFrame, lms: DataFrame, campus: DataFrame,
                           student: DataFrame, predictions: DataFrame,
                           labelled: bool = True) -> DataFrame:
    """The student-by-semester panel of the students with a label, or of all others.

    Aggregation happens before the joins, so each join sees one row per
    (StudentID, Semester) or per StudentID. Join strategy is left to the
    optimizer; adaptive execution turns the per-student sides into broadcast
    joins when their measured size is under the broadcast threshold.
    """
    base = dedupe_academic(academic.select(*ACADEMIC_COLUMNS))
    attrs = student.select("StudentID", *STUDENT_ATTRIBUTES)
    labels = latest_label(predictions.select("StudentID", "RiskLabel", "PredictionDate",
                                             "PredictionID", "Reviewed"))
    panel = (base
             .join(lms_by_semester(lms), ["StudentID", "Semester"], "left")
             .join(campus_by_semester(campus), ["StudentID", "Semester"], "left")
             .join(attrs, "StudentID", "left"))
    labels = labels.filter(F.col("RiskLabel").isNotNull())
    if labelled:
        panel = panel.join(labels, "StudentID", "inner")
    else:
        panel = (panel.join(labels, "StudentID", "left_anti")
                 .withColumn("RiskLabel", F.lit(None).cast("string")))
    return panel.select(*PANEL_COLUMNS)
