"""Features of the flat per-student snapshot that the scoring job reads.

Every step is a column expression over one snapshot row; the only shuffle is
the distinct that removes repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import flag, round_even
from riskframe.sources.schemas import SNAPSHOT_REQUIRED

RAW_MEASURES = ["gpa_sem1", "gpa_sem2", "gpa_sem3", "attendance", "lms_logins",
                "facility_access", "library_visits", "after_hours_wifi", "assignment_submissions"]
GPA_FEATURES = ["gpa_decline", "gpa_sem2_decline", "gpa_sem3_decline"]
FLAG_FEATURES = ["attendance_critical", "attendance_low", "lms_very_low", "campus_engagement",
                 "campus_isolated", "low_assignments", "behavioural_risk_score"]
# The nineteen model features in their fixed order.
MODEL_FEATURES = RAW_MEASURES + GPA_FEATURES + FLAG_FEATURES
LABELS = ["low", "medium", "high"]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def distinct_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.distinct()


def gpa_features(df: DataFrame) -> DataFrame:
    """GPA decline features; a null GPA counts as 0 ("not yet taken")."""
    g1, g2, g3 = (_z(c).cast("double") for c in ("gpa_sem1", "gpa_sem2", "gpa_sem3"))
    latest = F.when(g3 > 0, g3).when(g2 > 0, g2).when(g1 > 0, g1).otherwise(F.lit(0.0))
    return df.withColumns({
        "gpa_decline": g1 - g3,
        "gpa_sem2_decline": F.abs(g1 - g2),
        "gpa_sem3_decline": F.abs(g2 - g3),
        "gpa_latest": latest,
    })


def snapshot_flags(df: DataFrame) -> DataFrame:
    """Threshold flags and campus engagement; null measures count as 0."""
    att, logins = _z("attendance"), _z("lms_logins")
    engagement = _z("facility_access") + _z("library_visits")
    return df.withColumns({
        "attendance_critical": flag(att < 50),
        "attendance_low": flag((att >= 50) & (att < 70)),
        "lms_very_low": flag(logins <= 5),
        "lms_decline": flag(logins < 10),
        "campus_engagement": engagement.cast("int"),
        "campus_isolated": flag(engagement < 3),
        "high_after_hours": flag(_z("after_hours_wifi") > 10),
        "low_assignments": flag(_z("assignment_submissions") < 5),
    })


def behavioural_risk_score(df: DataFrame) -> DataFrame:
    """Weighted sum of five flags divided by the number of factors (0 to 1.8)."""
    weighted = (3 * F.col("attendance_critical") + 2 * F.col("lms_very_low")
                + 2 * F.col("campus_isolated") + F.col("high_after_hours")
                + F.col("low_assignments"))
    return df.withColumn("behavioural_risk_score", weighted.cast("double") / F.lit(5.0))


def engineered(df: DataFrame) -> DataFrame:
    return behavioural_risk_score(snapshot_flags(gpa_features(df)))


def label_expr() -> Column:
    lab = F.lower(F.trim(F.col("risk_label")))
    return F.when(lab.isin(*LABELS), lab)


def feature_matrix(snapshot: DataFrame) -> DataFrame:
    """student_id, the nineteen features as array<double> (nulls as 0), label."""
    eng = engineered(distinct_snapshot(snapshot))
    feats = F.array(*[_z(c).cast("double") for c in MODEL_FEATURES])
    return eng.select("student_id", feats.alias("features"), label_expr().alias("label"))


def gpa_trend_projection(snapshot: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Observed positive GPAs extended to eight semesters along their mean trend.

    Each step adds the trend and clamps to 1.5..4.0 without intermediate
    rounding; every value is reported to 1 place. ``keep`` names snapshot
    columns carried onto every output row.
    """
    keep = keep or []
    s = distinct_snapshot(snapshot)
    observed = F.filter(F.array("gpa_sem1", "gpa_sem2", "gpa_sem3"), lambda x: x > 0)
    n = F.size("observed")
    diffs_sum = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))), F.lit(0.0),
        lambda acc, i: acc + F.when(i <= n, F.try_element_at("observed", i)
                                    - F.try_element_at("observed", i - 1)).otherwise(F.lit(0.0)))
    trend = F.when(n > 1, diffs_sum / (n - 1)).otherwise(F.lit(0.0))
    s = s.select("student_id", *keep, observed.alias("observed")).filter(F.size("observed") > 0)
    s = s.withColumn("trend", trend)
    steps = F.sequence(F.lit(1), F.lit(8) - n)
    projected = F.when(n < 8, F.aggregate(
        steps, F.array().cast("array<double>"),
        lambda acc, i: F.concat(acc, F.array(F.least(F.lit(4.0), F.greatest(
            F.lit(1.5),
            F.coalesce(F.try_element_at(acc, F.lit(-1)), F.try_element_at("observed", F.lit(-1))) + F.col("trend"))))),
    )).otherwise(F.array().cast("array<double>"))
    s = s.withColumn("series", F.concat("observed", projected))
    return (s.select("student_id", *keep, "observed", F.posexplode("series").alias("pos", "g"))
            .select("student_id", *keep, (F.col("pos") + 1).cast("int").alias("position"),
                    round_even(F.col("g"), 1).alias("gpa"),
                    (F.col("pos") >= F.size("observed")).alias("projected")))


def student_indicators(snapshot: DataFrame) -> DataFrame:
    """Display indicators: first/last GPA, attendance status, warnings, GPA band."""
    s = distinct_snapshot(snapshot)
    last = F.col("gpa_sem3")
    att = F.col("attendance")
    return s.select(
        "student_id",
        F.col("gpa_sem1").alias("first_gpa"),
        last.alias("last_gpa"),
        (last < 2.5).alias("gpa_warning"),
        F.when(att < 60, F.lit("Critical")).when(att < 75, F.lit("Below threshold"))
        .when(att.isNotNull(), F.lit("Acceptable")).alias("attendance_status"),
        (F.col("lms_logins") < 5).alias("login_warning"),
        F.when(last >= 3.0, F.lit("high")).when(last >= 2.5, F.lit("mid"))
        .when(last.isNotNull(), F.lit("low")).alias("gpa_band"))


def filter_by_programme(snapshot: DataFrame, q: str) -> DataFrame:
    """Rows whose programme contains ``q`` as a literal, case-insensitive substring."""
    return distinct_snapshot(snapshot).filter(
        F.lower(F.col("programme")).contains(F.lower(F.lit(q))))


def validate_dataset(snapshot: DataFrame) -> DataFrame:
    """One row: row and column counts, nulls per column, and validity.

    Valid unless empty or missing a required column. All counts come from a
    single aggregate.
    """
    cols = snapshot.columns
    agg = snapshot.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                         for i, c in enumerate(cols)])
    has_required = all(c in cols for c in SNAPSHOT_REQUIRED)
    null_map = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                 F.array(*[F.col(f"_n{i}") for i in range(len(cols))]))
    return agg.select(F.col("_rows").alias("row_count"),
                      F.lit(len(cols)).alias("column_count"),
                      null_map.alias("null_counts"),
                      ((F.col("_rows") > 0) & F.lit(has_required)).alias("valid"))


def validate_records(snapshot: DataFrame) -> DataFrame:
    """Per row: missing required fields and range warnings for GPA and attendance."""
    def missing_text(c):
        return F.col(c).isNull() | (F.col(c) == "")

    missing = F.array_compact(F.array(
        F.when(missing_text("student_id"), F.lit("id")),
        F.when(missing_text("name"), F.lit("name")),
        F.when(missing_text("programme"), F.lit("programme")),
        F.when(F.col("year").isNull() | (F.col("year") == 0), F.lit("year"))))
    gpa_bad = F.lit(False)
    for c in ("gpa_sem1", "gpa_sem2", "gpa_sem3"):
        gpa_bad = gpa_bad | F.coalesce((F.col(c) < 0) | (F.col(c) > 4), F.lit(False))
    att_bad = F.coalesce((F.col("attendance") < 0) | (F.col("attendance") > 100), F.lit(False))
    warnings = F.array_compact(F.array(F.when(gpa_bad, F.lit("gpa_range")),
                                       F.when(att_bad, F.lit("attendance_range"))))
    return snapshot.select("student_id", (F.size(missing) == 0).alias("valid"),
                           missing.alias("missing_fields"), warnings.alias("warnings"))


def programme_academic_results(snapshot: DataFrame, q: str = "") -> DataFrame:
    """GPA results per programme and position 1..8, plus a pooled row.

    Each student's series is their observed positive GPAs followed by the
    projected values (one decimal). Per (programme, position): mean of values
    above 0 (2 places), count, highest, lowest; the row with a null position
    pools every positive value of the programme. ``cohort_size`` counts the
    programme's distinct students, including those without a positive GPA.
    """
    chosen = filter_by_programme(snapshot, q)
    series = gpa_trend_projection(chosen, keep=["programme"]).filter(F.col("gpa") > 0)
    # Series values have one decimal: summing whole tenths keeps the mean
    # exact up to the final division, so rounding does not depend on the
    # order in which partial sums are combined.
    tenths = F.sum(F.rint(F.col("gpa") * 10).cast("long"))
    mean = tenths / (F.lit(10.0) * F.count(F.lit(1)))
    stats = [round_even(mean, 2).alias("mean_gpa"), F.count(F.lit(1)).alias("n"),
             F.max("gpa").alias("highest"), F.min("gpa").alias("lowest")]
    per_position = series.groupBy("programme", "position").agg(*stats)
    pooled = series.groupBy("programme").agg(*stats).select(
        "programme", F.lit(None).cast("int").alias("position"), "mean_gpa", "n", "highest", "lowest")
    cohorts = chosen.groupBy("programme").agg(F.count_distinct("student_id").alias("cohort_size"))
    grid = cohorts.select("programme", "cohort_size",
                          F.explode(F.sequence(F.lit(1), F.lit(8))).alias("position"))
    positions = (grid.join(per_position, ["programme", "position"], "left")
                 .select("programme", "position", "mean_gpa",
                         F.coalesce("n", F.lit(0)).alias("n"), "highest", "lowest", "cohort_size"))
    pooled_rows = (cohorts.join(pooled, "programme", "left")
                   .select("programme", F.lit(None).cast("int").alias("position"), "mean_gpa",
                           F.coalesce("n", F.lit(0)).alias("n"), "highest", "lowest", "cohort_size"))
    return positions.unionByName(pooled_rows)


# Display names for model features; the four with a value are formatted below.
FEATURE_LABELS = {
    "gpa_sem1": "First-semester GPA",
    "gpa_sem2": "Second-semester GPA",
    "gpa_sem3": "Third-semester GPA",
    "library_visits": "Library visits",
    "after_hours_wifi": "Late-night campus WiFi use",
    "assignment_submissions": "Assignments submitted",
    "gpa_sem2_decline": "GPA change into second semester",
    "gpa_sem3_decline": "GPA change into third semester",
    "attendance_critical": "Attendance below 50%",
    "attendance_low": "Attendance between 50% and 70%",
    "lms_very_low": "Very low platform activity",
    "campus_engagement": "Campus engagement",
    "campus_isolated": "Little campus engagement",
    "low_assignments": "Few assignments submitted",
    "behavioural_risk_score": "Behavioural risk score",
}
EXPECTED_LOGINS = 20.0


def contribution_labels(snapshot: DataFrame) -> DataFrame:
    """Readable label per student and model feature.

    Four labels carry the student's own value: the GPA decline, attendance,
    the login shortfall against the expected weekly logins, and facility use
    (with its own wording for none). Other features use a display name, or
    their raw name when none is set.
    """
    eng = engineered(distinct_snapshot(snapshot))
    def num(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")
    shortfall = F.greatest(F.lit(0.0), (F.lit(EXPECTED_LOGINS) - num("lms_logins")) / EXPECTED_LOGINS)
    valued = {
        "gpa_decline": F.format_string("GPA fell by %.2f points", F.rint(num("gpa_decline") * 100) / 100),
        "attendance": F.format_string("Attendance at %.0f%%", F.rint(num("attendance"))),
        "lms_logins": F.format_string("Platform logins %.0f%% below the expected level",
                                      F.rint(shortfall * 100)),
        "facility_access": F.when(num("facility_access") == 0, F.lit("No campus facility use recorded"))
        .otherwise(F.format_string("Campus facility use: %.0f visits", F.rint(num("facility_access")))),
    }
    items = [F.struct(F.lit(f).alias("feature"),
                      (valued[f] if f in valued else F.lit(FEATURE_LABELS.get(f, f))).alias("label"))
             for f in MODEL_FEATURES]
    return (eng.select("student_id", F.explode(F.array(*items)).alias("x"))
            .select("student_id", "x.feature", "x.label"))
