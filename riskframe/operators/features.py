"""Row-level derived features of the panel and of academic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import flag, round_even

FLAG_COLUMNS = ["AcademicDeclineFlag", "SocialWithdrawalFlag", "DigitalDisengagementFlag"]


def behaviour_flags(df: DataFrame) -> DataFrame:
    """Add the three behaviour flags; a comparison with null is false."""
    return df.withColumns({
        "AcademicDeclineFlag": flag(F.col("GPAChange") < F.lit(-0.5)),
        "SocialWithdrawalFlag": flag((F.col("AvgAttendanceRate") < 50)
                                     & (F.col("AvgDiningSwipes") < 5)
                                     & (F.col("AvgLibraryVisits") < 1)),
        "DigitalDisengagementFlag": flag((F.col("AvgLoginFrequency") < 2)
                                         & (F.col("TotalMissed") > 3)
                                         & (F.col("AvgSessionDuration") < 10)),
    })


def activity_ratios(df: DataFrame) -> DataFrame:
    """Assignment completion rate and late-night ratio, 4 places, halves even."""
    submitted = F.col("TotalSubmitted").cast("double")
    missed = F.col("TotalMissed").cast("double")
    total = submitted + missed
    completion = F.when(total == 0, F.lit(0.0)).otherwise(submitted / total)
    late = F.try_divide(F.col("AvgLateNightSessions").cast("double"),
                        F.col("AvgLoginFrequency").cast("double") + F.lit(1.0))
    return df.withColumns({
        "AssignmentCompletionRate": round_even(completion, 4),
        "LateNightRatio": round_even(late, 4),
    })


# Right-closed GPA bins: (upper edge, tier); the lowest bin includes 0.
GPA_TIER_EDGES = [(1.5, 4), (2.0, 3), (2.5, 2), (3.0, 1), (4.01, 0)]


def gpa_tier_expr(gpa: Column) -> Column:
    g = gpa.cast("double")
    expr = F.when((g < 0) | (g > 4.01), F.lit(None).cast("int"))
    for edge, tier in GPA_TIER_EDGES:
        expr = expr.when(g <= edge, F.lit(tier))
    return expr


def gpa_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("GPATier", gpa_tier_expr(F.col("GPA")))


def academic_standing_expr(gpa: Column) -> Column:
    """Standing implied by a GPA: >= 2 good, >= 1 probation, else suspended."""
    return (F.when(gpa >= 2, F.lit("Good Standing"))
            .when(gpa >= 1, F.lit("Academic Probation"))
            .when(gpa.isNotNull(), F.lit("Suspended")))


def credit_completion_expr(passed: Column, failed: Column, withdrawn: Column) -> Column:
    """100 x passed / all courses, 2 places halves even; 100 with no courses."""
    total = passed + failed + withdrawn
    return F.when(total == 0, F.lit(100.0)).otherwise(
        round_even(F.lit(100.0) * passed.cast("double") / total.cast("double"), 2))


def gpa_change(deduped_academic: DataFrame) -> DataFrame:
    """GPA minus the same student's previous semester GPA (byte order of labels).

    A lag needs each student's semesters together; the window is partitioned
    by student, and one student's semesters are a handful of rows.
    """
    w = Window.partitionBy("StudentID").orderBy("Semester")
    prev = F.lag("GPA").over(w)
    return deduped_academic.select(
        "StudentID", "Semester", "GPA",
        (F.col("GPA") - prev).cast("decimal(4,2)").alias("GPAChange"))


def encode_status_and_target(df: DataFrame) -> DataFrame:
    """Active-student indicator, binary High target and three-class target."""
    label = F.col("RiskLabel")
    return df.withColumns({
        "IsActiveStudent": flag(F.col("EnrolmentStatus") == F.lit("Active")),
        "RiskBinary": flag(label == F.lit("High")),
        "RiskMulticlass": (F.when(label == "Low", F.lit(0)).when(label == "Medium", F.lit(1))
                           .when(label == "High", F.lit(2))),
    })
