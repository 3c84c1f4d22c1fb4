"""Monitoring jobs: how well stored predictions held, for whom, and what has changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import semester_of
from riskframe.operators import panel as panel_ops
from riskframe.operators.calibration import calibrate, fit_calibration
from riskframe.operators.ranking import running_total
from riskframe.plans.common import Tables
from riskframe.sources.sinks import publish, write_version

WINDOW_DAYS = 28
LEAST_SHARE = 0.0001


def _known_in_window(asked: DataFrame, facts: DataFrame, day: str, fact_id: str) -> DataFrame:
    """Facts of the 28 days before each prediction, in the version known at its time.

    Student and four-week period form the join key, so a prediction meets the facts of two
    periods and not the student's whole history.
    """
    period = F.floor(F.unix_date(F.col(day)) / WINDOW_DAYS)
    asked_day = F.unix_date(F.to_date("PredictionDate"))
    periods = F.array_distinct(F.array(F.floor((asked_day - WINDOW_DAYS) / WINDOW_DAYS),
                                       F.floor((asked_day - 1) / WINDOW_DAYS)))
    met = (asked.withColumn("_period", F.explode(periods))
           .join(facts.withColumn("_period", period), ["StudentID", "_period"])
           .filter((F.col("RecordedAt") <= F.col("PredictionDate"))
                   & F.datediff(F.to_date("PredictionDate"), F.col(day)).between(1, WINDOW_DAYS)))
    return (met.groupBy("PredictionID", day)
            .agg(F.max_by(F.struct(*facts.columns), F.struct("RecordedAt", fact_id)).alias("fact"))
            .select("PredictionID", "fact.*"))


def features_as_of_prediction(spark: SparkSession, root: str) -> DataFrame:
    """What was known about the student when each reviewed prediction was made.

    A fact counts from the moment it was recorded, and a correction replaces the
    older row from then on, so nothing learnt later can leak into training.
    """
    t = Tables(spark, root)
    asked = t.risk_prediction.filter("Reviewed = 1").select(
        "PredictionID", "StudentID", "PredictionDate", "RiskLabel")
    keys = asked.drop("RiskLabel")
    lms = _known_in_window(keys, t.lms_activity.select(
        "StudentID", "WeekOf", "RecordedAt", "ActivityID", "LoginFrequency", "AssignmentsMissed",
        "SessionDurationAvg"), "WeekOf", "ActivityID")
    lms = lms.groupBy("PredictionID").agg(
        F.avg("LoginFrequency").alias("mean_logins"), F.sum("AssignmentsMissed").alias("missed"),
        F.avg("SessionDurationAvg").alias("mean_session"))
    campus = _known_in_window(keys, t.campus_behaviour.select(
        "StudentID", "RecordDate", "RecordedAt", "BehaviourID", "AttendanceRate", "LibraryVisits"),
        "RecordDate", "BehaviourID")
    campus = campus.groupBy("PredictionID").agg(
        F.avg("AttendanceRate").alias("mean_attendance"),
        F.sum("LibraryVisits").alias("library_visits"))
    grades = (keys.join(t.academic_record.select("StudentID", "Semester", "RecordedAt", "RecordID",
                                                 "GPA"), "StudentID")
              .filter(F.col("RecordedAt") <= F.col("PredictionDate")).groupBy("PredictionID")
              .agg(F.max_by("GPA", F.struct(F.upper("Semester"), "RecordedAt", "RecordID"))
                   .alias("gpa")))
    return (asked.join(lms, "PredictionID", "left").join(campus, "PredictionID", "left")
            .join(grades, "PredictionID", "left")
            .select("PredictionID", "StudentID", "PredictionDate", "mean_logins", "missed",
                    "mean_session", "mean_attendance", "library_visits", "gpa", "RiskLabel"))


def with_outcome(predictions: DataFrame, academic: DataFrame) -> DataFrame:
    """Add ``adverse``: whether the next semester brought a GPA below 2 or a fall above a half.

    The latest regrade of that semester counts. Null where it has no grade.
    """
    date = F.col("PredictionDate")
    following = semester_of(F.add_months(F.to_date(date), 6))
    grades = (academic.groupBy(F.col("StudentID").alias("_student"),
                               F.upper("Semester").alias("_semester"))
              .agg(F.max_by(F.struct("GPA", "GPAChange"), F.struct("RecordedAt", "RecordID"))
                   .alias("_grade")))
    adverse = (F.col("_grade.GPA") < 2) | F.coalesce(F.col("_grade.GPAChange") < -0.5, F.lit(False))
    return (predictions.join(grades, (F.col("StudentID") == F.col("_student"))
                             & (following == F.col("_semester")), "left")
            .withColumn("adverse", F.when(F.col("_grade").isNotNull(), adverse))
            .drop("_student", "_semester", "_grade"))


def prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often each stored label was followed by failing or falling grades.

    ``lift`` compares a label with all predictions of its model version; a useful
    "High" has a lift well above one.
    """
    t = Tables(spark, root)
    counts = (with_outcome(t.risk_prediction, t.academic_record).groupBy("ModelVersion", "RiskLabel")
              .agg(F.count("*").alias("predictions"), F.count("adverse").alias("followed"),
                   F.count_if("adverse").alias("adverse")))
    version = Window.partitionBy("ModelVersion")
    overall = F.try_divide(F.sum("adverse").over(version), F.sum("followed").over(version))
    return (counts.withColumn("adverse_rate", F.try_divide("adverse", "followed"))
            .withColumn("lift", F.try_divide(F.col("adverse_rate"), overall)))


def calibrate_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every stored score as the rate at which such scores were followed by bad grades.

    The fitted rates are published as ``score-calibration``, so that ``calibrate`` can turn
    new scores of the same model versions into rates.
    """
    t = Tables(spark, root)
    scores = {"model": F.col("ModelVersion"), "score": F.col("RiskScore")}
    judged = with_outcome(t.risk_prediction, t.academic_record).filter("adverse IS NOT NULL")
    path, fitted = write_version(spark, fit_calibration(
        judged.withColumns(scores).withColumn("hit", F.col("adverse"))), "score-calibration")
    publish(spark, "score-calibration", path)
    rates = calibrate(t.risk_prediction.withColumns(scores), fitted)
    return (t.risk_prediction.join(rates, (F.col("ModelVersion") == F.col("model"))
                                   & (F.col("RiskScore") == F.col("score")), "left")
            .select("PredictionID", "ModelVersion", "RiskScore", F.col("rate").alias("calibrated")))


def fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flagged, wrongly flagged and missed shares of predictions per group of students."""
    t = Tables(spark, root)
    judged = with_outcome(t.risk_prediction, t.academic_record).filter("adverse IS NOT NULL")
    age = F.year("PredictionDate") - F.year("DateOfBirth")
    band = F.when(age < 21, "under 21").when(age < 25, "21-24").otherwise("25 and over")
    groups = {"Gender": F.col("Gender"), "NationalityCode": F.col("NationalityCode"),
              "YearOfStudy": F.col("YearOfStudy").cast("string"), "AgeBand": band}
    flagged = F.coalesce(F.lower(F.trim("RiskLabel")) == "high", F.lit(False))
    rows = judged.join(t.student, "StudentID").select(
        flagged.alias("flagged"), "adverse",
        F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("group_value"))
                            for name, value in groups.items()])).alias("of"))

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(F.count_if(part & whole), F.count_if(whole))

    return rows.groupBy("of.attribute", "of.group_value").agg(
        F.count("*").alias("predictions"), share(F.col("flagged"), F.lit(True)).alias("flagged_rate"),
        share(F.col("flagged"), ~F.col("adverse")).alias("false_alarm_rate"),
        share(~F.col("flagged"), F.col("adverse")).alias("miss_rate"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of student behaviour against the active model's semester.

    The baseline's tenths set the bins. An index above 0.2 is commonly read as a
    shift that calls for a new model.
    """
    t = Tables(spark, root)
    parts = []
    for frame, measures in ((panel_ops.lms_by_semester(t.lms_activity), panel_ops.LMS_MEASURES),
                            (panel_ops.campus_by_semester(t.campus_behaviour),
                             panel_ops.CAMPUS_MEASURES)):
        pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                 for m in measures]
        parts.append(frame.select("Semester", F.explode(F.array(*pairs)).alias("p"))
                     .select("Semester", "p.*").filter("value IS NOT NULL"))
    values = parts[0].union(parts[1]).groupBy("Semester", "measure", "value").agg(
        F.count("*").alias("copies"))
    # Read three times below; written once, the facts are aggregated once.
    _, values = write_version(spark, values, "semester-values")

    active = (t.model_registry.filter("IsActive = 1")
              .agg(F.max_by("TrainedOn", "ModelID").alias("trained"))
              .select(semester_of("trained").alias("Semester")))
    ranked = running_total(values.join(active, "Semester", "left_semi"), ["measure"],
                           [F.col("value")], F.col("copies"), "before")
    sizes = ranked.groupBy("measure").agg(F.sum("copies").alias("size"))
    at_tenth = F.exists(F.sequence(F.lit(1), F.lit(9)), lambda i: (
        (F.ceil(i * F.col("size") / 10) > F.col("before"))
        & (F.ceil(i * F.col("size") / 10) <= F.col("before") + F.col("copies"))))
    edges = (ranked.join(sizes, "measure").filter(at_tenth).groupBy("measure")
             .agg(F.array_sort(F.collect_list("value")).alias("edges")))

    in_bin = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    counts = (values.join(F.broadcast(edges), "measure")  # twelve measures, nine edges each
              .groupBy("Semester", "measure", F.size("edges").alias("last"), in_bin.alias("bin"))
              .agg(F.sum("copies").alias("in_bin")))
    spread = counts.groupBy("Semester", "measure", "last").agg(
        F.sum("in_bin").alias("students"),
        F.map_from_entries(F.collect_list(F.struct("bin", "in_bin"))).alias("bins"))
    base = spread.join(active, "Semester", "left_semi").select(
        "measure", F.col("students").alias("base_students"), F.col("bins").alias("base_bins"))

    def share(bins: str, students: str, i: Column) -> Column:
        found = F.coalesce(F.try_element_at(F.col(bins), i), F.lit(0)) / F.col(students)
        return F.greatest(found, F.lit(LEAST_SHARE))

    def term(total: Column, i: Column) -> Column:
        p, q = share("bins", "students", i), share("base_bins", "base_students", i)
        return total + (p - q) * F.log(p / q)

    return spread.join(base, "measure").select(
        "Semester", "measure", "students",
        F.aggregate(F.sequence(F.lit(0), F.col("last")), F.lit(0.0), term).alias("psi"))


def silent_students(spark: SparkSession, root: str,
                    as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Active students not seen online or on campus for two weeks, with their current label."""
    t = Tables(spark, root)
    presence = ["AttendanceRate", "LibraryVisits", "DiningSwipes", "LateNightWiFiSessions",
                "RecreationFacilityUse", "AccommodationSwipes"]
    # Nulls are skipped by greatest().
    online = t.lms_activity.filter("LoginFrequency > 0").select("StudentID", F.col("WeekOf").alias("day"))
    present = t.campus_behaviour.filter(F.greatest(*presence) > 0).select(
        "StudentID", F.col("RecordDate").alias("day"))
    seen = (online.union(present).filter(F.col("day") < F.lit(as_of)).groupBy("StudentID")
            .agg(F.max("day").alias("last_seen")))
    labels = t.risk_prediction.groupBy("StudentID").agg(
        F.max_by("RiskLabel", F.struct("PredictionDate", "PredictionID")).alias("RiskLabel"))
    silent = F.datediff(F.lit(as_of), "last_seen")
    return (t.student.filter("EnrolmentStatus = 'Active'").select("StudentID", "FullName")
            .join(seen, "StudentID", "left").withColumn("days_silent", silent)
            .filter("days_silent IS NULL OR days_silent >= 14").join(labels, "StudentID", "left"))
