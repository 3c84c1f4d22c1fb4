"""Activity jobs: spells of withdrawal, and profiles of any period from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import semester_of
from riskframe.operators.facts import last_per_key
from riskframe.plans.common import Tables
from riskframe.sources.sinks import publish, published, write_version
from riskframe.sources.tables import tables_key

HABIT_DAYS = (-56, -7)
LEAST_WEEKS = 4

# Table, date column and id of the measures that are summarised.
PROFILED = {
    "lms_activity": ("WeekOf", "ActivityID", ["LoginFrequency", "SessionDurationAvg"]),
    "campus_behaviour": ("RecordDate", "BehaviourID", ["AttendanceRate", "LibraryVisits"]),
}
# Sketch sizes: ranks within about 0.4 % and distinct counts within about 0.8 %.
RANK_SKETCH_K = 800
COUNT_SKETCH_LG_K = 14


def low_spells(weeks: DataFrame) -> DataFrame:
    """Runs of weeks in which a student's logins are below half of the student's own habit.

    ``weeks`` has one row per student and week. The habit is the mean of the eight weeks
    before; it is unknown, and no week is low, with fewer than four values. A spell goes on
    as long as the next low week is seven days later. Gives StudentID, first_week, weeks and
    the habit of the first week.
    """
    day = F.unix_date("WeekOf")
    before = Window.partitionBy("StudentID").orderBy("_day").rangeBetween(*HABIT_DAYS)
    low = (weeks.withColumn("_day", day)
           .withColumns({"habit": F.avg("LoginFrequency").over(before),
                         "_known": F.count("LoginFrequency").over(before)})
           .filter((F.col("_known") >= LEAST_WEEKS) & (F.col("LoginFrequency") < F.col("habit") / 2)))
    # Weeks seven days apart share a weekday and, less seven days per week counted, a day.
    weekday = F.pmod("_day", F.lit(7))
    place = F.row_number().over(Window.partitionBy("StudentID", weekday).orderBy("_day"))
    return (low.withColumn("_run", F.col("_day") - 7 * place).groupBy("StudentID", "_run")
            .agg(F.min("WeekOf").alias("first_week"), F.count("*").cast("int").alias("weeks"),
                 F.min_by("habit", "WeekOf").alias("habit"))
            .drop("_run"))


def withdrawal_spells(spark: SparkSession, root: str) -> DataFrame:
    """Spells of withdrawal from the learning platform, with the risk label known before them.

    Predictions are reduced to the last of each student and day first, so what meets in one
    task is bounded by the days of one student.
    """
    t = Tables(spark, root)
    facts = t.lms_activity.select("StudentID", "WeekOf", "LoginFrequency", "RecordedAt", "ActivityID")
    weeks = last_per_key(facts, ["StudentID", "WeekOf"], ["RecordedAt", "ActivityID"]).join(
        t.student.select("StudentID"), "StudentID", "left_semi")
    told = (t.risk_prediction.groupBy("StudentID", F.unix_date(F.to_date("PredictionDate")).alias("_day"))
            .agg(F.max_by(F.struct("RiskLabel"), F.struct("PredictionDate", "PredictionID"))
                 .alias("_told")))
    spells = low_spells(weeks).withColumn("_day", F.unix_date("first_week"))
    earlier = Window.partitionBy("StudentID").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, -1)
    return (spells.unionByName(told, allowMissingColumns=True)
            .withColumn("_last", F.last("_told", ignorenulls=True).over(earlier))
            .filter("first_week IS NOT NULL")
            .select("StudentID", "first_week", "weeks", "habit", F.col("_last.RiskLabel").alias("RiskLabel")))


def summarise(facts: DataFrame, day: str, fact_id: str, measures: list[str]) -> DataFrame:
    """One mergeable summary per semester and measure: exact count, students and ranks.

    Repeated rows count once. Sketches combine map-side, so only they are shuffled.
    """
    rows = facts.select(fact_id, "StudentID", day, *measures).distinct()
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in measures]
    return (rows.select(semester_of(day).alias("semester"), "StudentID",
                        F.explode(F.array(*pairs)).alias("of"))
            .select("semester", "StudentID", "of.*").filter("value IS NOT NULL")
            .groupBy("measure", "semester")
            .agg(F.count("*").alias("n"),
                 F.hll_sketch_agg("StudentID", COUNT_SKETCH_LG_K).alias("students"),
                 F.kll_sketch_agg_double("value", RANK_SKETCH_K).alias("ranks")))


def activity_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries of the tables in their present state, written on first use."""
    name = f"activity-summaries/{tables_key(spark, root, *PROFILED)}"
    path = published(spark, name)
    if path is None:
        t = Tables(spark, root)
        lms, campus = [summarise(getattr(t, table), *how) for table, how in PROFILED.items()]
        path, _ = write_version(spark, lms.union(campus), "activity-summaries")
        publish(spark, name, path)
    return spark.read.parquet(path)


def profile_periods(summaries: DataFrame) -> DataFrame:
    """Count, students and quartiles of every run of semesters, from summaries alone."""
    ends = summaries.select("measure", F.col("semester").alias("last_semester"))
    starts = summaries.select("measure", F.col("semester").alias("first_semester"))
    periods = starts.join(ends, "measure").filter("first_semester <= last_semester")
    merged = (periods.join(summaries, "measure")
              .filter(F.col("semester").between(F.col("first_semester"), F.col("last_semester")))
              .groupBy("measure", "first_semester", "last_semester")
              .agg(F.sum("n").alias("n"),
                   F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
                   F.kll_merge_agg_double("ranks", RANK_SKETCH_K).alias("_ranks")))
    return merged.select("measure", "first_semester", "last_semester", "n", "students", *[
        F.kll_sketch_get_quantile_double("_ranks", F.lit(share)).alias(name)
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])


def period_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Student activity over any run of semesters, without reading the facts again."""
    return profile_periods(activity_summaries(spark, root))
