"""The roster: one nested record per student that staff screens read.

Records come from the snapshot and change through partial patches. A patch
names the fields it sets in ``set_fields``; a field it does not name is
unchanged, and a named field that is null clears the value. Per field the
patch with the greatest (event_time, event_id) wins, so the result does not
depend on arrival order, and late or repeated patches are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import round_even, round_half_up
from riskframe.sources.schemas import PATCH_FIELDS, SNAPSHOT_REQUIRED
from riskframe.sources.tables import require_columns

FIELD_NAMES = [name for name, _ in PATCH_FIELDS]
ROSTER_COLUMNS = ["id", "name", "programme", "year", "gpa", "attendance", "lmsLogins",
                  "facilityAccess", "risk", "tier", "explanation", "intervention", "shap",
                  "lastUpdated"]
# Fields each reader role may not see.
HIDDEN_BY_ROLE = {"counsellor": [], "admin": [], "welfare": ["shap", "explanation"]}


class UnknownRoleError(ValueError):
    """A reader role outside the known set asked for roster records."""


def ingest_snapshot(snapshot: DataFrame, *more: str) -> DataFrame:
    """One nested roster record per snapshot row (repeats kept).

    A null year becomes 1; the three GPAs become a list, nulls kept as null
    elements. Columns named in ``more`` are taken along.
    """
    require_columns(snapshot, SNAPSHOT_REQUIRED, "snapshot")
    return snapshot.select(
        F.col("student_id").alias("id"), "name", "programme",
        F.coalesce(F.col("year"), F.lit(1)).alias("year"),
        F.array(F.col("gpa_sem1").cast("double"), F.col("gpa_sem2").cast("double"),
                F.col("gpa_sem3").cast("double")).alias("gpa"),
        F.col("attendance").alias("attendance"),
        F.col("lms_logins").alias("lmsLogins"),
        F.col("facility_access").alias("facilityAccess"), *more)


def base_roster(snapshot: DataFrame) -> DataFrame:
    """Ingested records, repeats once, one per id, with no scores yet."""
    records = ingest_snapshot(snapshot).distinct().dropDuplicates(["id"])
    typed = dict(PATCH_FIELDS)
    return records.select(
        *[c for c in ["id", "name", "programme", "year", "gpa", "attendance", "lmsLogins",
                      "facilityAccess"]],
        F.lit(None).cast(typed["risk"]).alias("risk"),
        F.lit(None).cast(typed["tier"]).alias("tier"),
        F.lit(None).cast(typed["explanation"]).alias("explanation"),
        F.lit(None).cast(typed["intervention"]).alias("intervention"),
        F.lit(None).cast(typed["shap"]).alias("shap"),
        F.lit(None).cast("date").alias("lastUpdated"))


def unique_patches(patches: DataFrame) -> DataFrame:
    """One row per event_id (rows sharing an event_id are copies)."""
    return patches.dropDuplicates(["event_id"])


def applicable_patches(roster: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches whose id (byte comparison) has a roster record; others are ignored."""
    return unique_patches(patches).join(roster.select("id"), "id", "left_semi")


def _field_winner(field: str) -> Column:
    """Struct(v) of the latest patch setting ``field``; null when none sets it.

    Wrapping the value keeps an explicit null distinct from "not set", and a
    null ordering key makes ``max_by`` skip patches that leave it unchanged.
    """
    key = F.when(F.array_contains("set_fields", field), F.struct("event_time", "event_id"))
    return F.max_by(F.struct(F.col(field).alias("v")), key)


def patch_state(patches: DataFrame) -> DataFrame:
    """Per id: the winning value of every field and the latest event date.

    A grouped aggregate, combined map-side, so one very busy id never
    gathers its patches in a single task.
    """
    return patches.groupBy("id").agg(
        *[_field_winner(f).alias(f"_w_{f}") for f in FIELD_NAMES],
        F.to_date(F.max("event_time")).alias("_last"))


def merge_state(roster: DataFrame, state: DataFrame) -> DataFrame:
    """Overlay per-field winners on the records; unset fields keep their value."""
    joined = roster.join(state, "id", "left")
    out = {f: F.when(F.col(f"_w_{f}").isNull(), F.col(f)).otherwise(F.col(f"_w_{f}.v"))
           for f in FIELD_NAMES}
    out["lastUpdated"] = F.when(F.col("_last").isNull(), F.col("lastUpdated")).otherwise(F.col("_last"))
    return joined.withColumns(out).select(*ROSTER_COLUMNS)


def apply_patches(roster: DataFrame, patches: DataFrame) -> DataFrame:
    """The roster after every applicable patch, field by field."""
    return merge_state(roster, patch_state(applicable_patches(roster, patches)))


def project_by_role(roster: DataFrame, role: str) -> DataFrame:
    """Records as ``role`` may see them; unknown roles are rejected."""
    if role not in HIDDEN_BY_ROLE:
        raise UnknownRoleError(f"unknown reader role {role!r}; expected one of "
                               f"{sorted(HIDDEN_BY_ROLE)}")
    return roster.drop(*HIDDEN_BY_ROLE[role])


def risk_statistics(roster: DataFrame) -> DataFrame:
    """One row of totals; a null risk counts as 0 in the mean."""
    tier = F.col("tier")
    mean = F.coalesce(F.avg(F.coalesce(F.col("risk"), F.lit(0.0))), F.lit(0.0))
    return roster.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(tier == "high").alias("high"),
                      F.count_if(tier == "medium").alias("medium"),
                      F.count_if(tier == "low").alias("low"),
                      round_even(mean, 3).alias("mean_risk"))


def semester_class_averages(roster: DataFrame, positions: int = 8) -> DataFrame:
    """Mean and count of positive GPAs at each list position 1..positions."""
    values = (roster.select(F.posexplode("gpa").alias("pos", "g"))
              .filter((F.col("g") > 0) & (F.col("pos") < positions))
              .groupBy((F.col("pos") + 1).cast("int").alias("position"))
              .agg(round_even(F.avg("g"), 2).alias("mean_gpa"),
                   F.count(F.lit(1)).alias("n")))
    spark = roster.sparkSession
    all_positions = spark.range(1, positions + 1).select(F.col("id").cast("int").alias("position"))
    return (all_positions.join(values, "position", "left")
            .select("position", "mean_gpa", F.coalesce("n", F.lit(0)).alias("n")))


def top_risk_factors(roster: DataFrame, k: int = 3) -> DataFrame:
    """First k positive contributions, each as a percentage of the largest |value|."""
    with_list = roster.filter(F.size("shap") > 0).select(
        "id",
        F.slice(F.filter("shap", lambda e: e["value"] > 0), 1, k).alias("pos"),
        F.array_max(F.transform("shap", lambda e: F.abs(e["value"]))).alias("m"))
    return (with_list.select("id", "m", F.posexplode("pos").alias("i", "e"))
            .select("id", (F.col("i") + 1).cast("int").alias("position"),
                    F.col("e.feature").alias("feature"), F.col("e.value").alias("value"),
                    round_half_up(F.lit(100.0) * F.col("e.value") / F.col("m"))
                    .cast("int").alias("pct")))


# Intervention type and the ordered actions offered for each tier.
INTERVENTION_TYPES = {"high": "Immediate", "medium": "Proactive", "low": "Preventive"}
DEFAULT_ACTIONS = {
    "Immediate": ["Contact the student within 24 hours",
                  "Book an urgent wellbeing appointment",
                  "Alert the academic adviser",
                  "Agree a safety and support plan"],
    "Proactive": ["Invite the student to a check-in meeting",
                  "Share study-skills and peer-support resources",
                  "Review progress again in two weeks"],
    "Preventive": ["Send the wellbeing resources newsletter",
                   "Keep monitoring at the regular review"],
}


def recommend_interventions(roster: DataFrame, actions: dict | None = None) -> DataFrame:
    """Intervention type and action list chosen by tier alone.

    ``high`` gets Immediate, ``medium`` Proactive, anything else (null or a
    differently written tier) Preventive. The action table is a small literal
    map, evaluated inside the projection.
    """
    table = actions or DEFAULT_ACTIONS
    tier = F.col("tier")
    kind = (F.when(tier == "high", F.lit(INTERVENTION_TYPES["high"]))
            .when(tier == "medium", F.lit(INTERVENTION_TYPES["medium"]))
            .otherwise(F.lit(INTERVENTION_TYPES["low"])))
    action_map = F.create_map(*[x for t, acts in table.items()
                                for x in (F.lit(t), F.array(*[F.lit(a) for a in acts]))])
    return roster.select("id", "tier", kind.alias("intervention_type"),
                         F.element_at(action_map, kind).alias("actions"))


# Plain-language template per tier; {name} is the student's name.
EXPLANATION_TEMPLATES = {
    "high": ("{name} shows several strong warning signs across attendance, engagement "
             "and grades. A counsellor should review this record promptly."),
    "medium": ("{name} shows some warning signs that are worth a conversation. "
               "A check-in is suggested."),
    "low": ("{name} shows no strong warning signs at present. Routine monitoring "
            "continues."),
}
NAME_FALLBACK = "This student"


def explanation_text(roster: DataFrame, templates: dict | None = None) -> DataFrame:
    """One explanation per record from its tier's template and the name."""
    t = templates or EXPLANATION_TEMPLATES
    name = F.coalesce(F.when(F.trim(F.col("name")) != "", F.trim(F.col("name"))),
                      F.lit(NAME_FALLBACK))

    def fill(template: str) -> Column:
        before, _, after = template.partition("{name}")
        return F.concat(F.lit(before), name, F.lit(after))

    tier = F.col("tier")
    text = (F.when(tier == "high", fill(t["high"])).when(tier == "medium", fill(t["medium"]))
            .otherwise(fill(t["low"])))
    return roster.select("id", "tier", text.alias("explanation"))


def flatten_roster(patches: DataFrame) -> DataFrame:
    """GPA lists to three columns; a missing 2nd or 3rd value falls back to the 1st."""
    rows = unique_patches(patches).filter(F.col("gpa").isNotNull())
    n = F.size("gpa")
    first = F.when(n >= 1, F.try_element_at("gpa", F.lit(1))).otherwise(F.lit(0.0))
    return rows.select(
        "event_id", "id", first.alias("gpa_sem1"),
        F.when(n >= 2, F.try_element_at("gpa", F.lit(2))).otherwise(first).alias("gpa_sem2"),
        F.when(n >= 3, F.try_element_at("gpa", F.lit(3))).otherwise(first).alias("gpa_sem3"))


def lookup_students(roster: DataFrame, ids: DataFrame) -> DataFrame:
    """Records whose id is in ``ids`` (one column ``id``); repeats give one row."""
    return roster.join(ids.select("id").distinct(), "id", "left_semi")


def merge_predictions(roster: DataFrame, predictions: DataFrame) -> DataFrame:
    """Risk and tier from each student's latest stored prediction; no inserts."""
    latest = (predictions.groupBy("StudentID")
              .agg(F.max_by(F.struct("RiskScore", "RiskLabel", "PredictionDate"),
                            F.struct("PredictionDate", "PredictionID")).alias("p"))
              .select(F.col("StudentID").alias("id"),
                      F.col("p.RiskScore").cast("double").alias("_risk"),
                      F.lower(F.trim(F.col("p.RiskLabel"))).alias("_tier"),
                      F.to_date("p.PredictionDate").alias("_date")))
    joined = roster.join(latest, "id", "left")
    matched = F.col("_date").isNotNull()
    return joined.withColumns({
        "risk": F.when(matched, F.col("_risk")).otherwise(F.col("risk")),
        "tier": F.when(matched, F.col("_tier")).otherwise(F.col("tier")),
        "lastUpdated": F.when(matched, F.col("_date")).otherwise(F.col("lastUpdated")),
    }).select(*ROSTER_COLUMNS)


def last_set_value(events: DataFrame, key: str, time_col: str, tie_col: str,
                   field: str, out: str) -> DataFrame:
    """For every event, the value of ``field`` after applying events up to it.

    An event sets the field when ``set_fields`` names it. Running "last value"
    windows are split by day, so a very busy key spreads over many tasks;
    each day then starts from the value carried over from earlier days,
    computed on a table of one row per (key, day).
    """
    setting = F.when(F.array_contains("set_fields", field), F.struct(F.col(field).alias("v")))
    e = events.withColumns({"_day": F.to_date(time_col), "_set": setting})
    in_day = Window.partitionBy(key, "_day").orderBy(time_col, tie_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_in_day", F.last("_set", ignorenulls=True).over(in_day))
    day_last = e.groupBy(key, "_day").agg(F.max_by(
        "_set", F.when(F.col("_set").isNotNull(), F.struct(time_col, tie_col))).alias("_day_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.select(key, "_day",
                            F.last("_day_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (e.join(carry, [key, "_day"], "left")
            .withColumn(out, F.coalesce("_in_day", "_carry"))
            .drop("_day", "_set", "_in_day", "_carry"))


def field_changes(roster: DataFrame, patches: DataFrame) -> DataFrame:
    """What every patch really altered: ``changed_fields``, and their new values.

    Patches apply in (event_time, event_id) order, each id's from its record in ``roster``.
    A field counts as changed when the patch sets it to another value than it had; all other
    fields are null. Patches that alter nothing keep a row, with no changed fields.

    The value before a patch is the last one set earlier that day, else on earlier days,
    else the record's. So a very busy id spreads over many tasks.
    """
    order = ["event_time", "event_id"]
    values = {f: F.when(F.array_contains("set_fields", f), F.struct(F.col(f).alias("v")))
              for f in FIELD_NAMES}
    events = unique_patches(patches).select(*order, "id", "user", F.to_date("event_time").alias("_day"),
                                            *[value.alias(f) for f, value in values.items()])
    days = events.groupBy("id", "_day").agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.struct(*order))).alias(f) for f in FIELD_NAMES])
    earlier_days = Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("id", "_day", *[F.last(f, ignorenulls=True).over(earlier_days)
                                          .alias(f"_carried_{f}") for f in FIELD_NAMES])
    that_day = (Window.partitionBy("id", "_day").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumns({f"_before_{f}": F.last(f, ignorenulls=True).over(that_day)
                                 for f in FIELD_NAMES})
    records = roster.select("id", *[F.struct(F.col(f).alias("v")).alias(f"_record_{f}")
                                    for f in FIELD_NAMES])
    placed = events.join(carried, ["id", "_day"]).join(records, "id")

    def changed(f: str) -> Column:
        before = F.coalesce(f"_before_{f}", f"_carried_{f}", f"_record_{f}")
        return F.col(f).isNotNull() & ~F.col(f)["v"].eqNullSafe(before["v"])

    placed = placed.withColumn("changed_fields", F.array_compact(
        F.array(*[F.when(changed(f), F.lit(f)) for f in FIELD_NAMES])))
    return placed.select("event_id", "event_time", "id", "user", "changed_fields", *[
        F.when(F.array_contains("changed_fields", f), F.col(f)["v"]).alias(f) for f in FIELD_NAMES])


def audit_trail(roster: DataFrame, patches: DataFrame) -> DataFrame:
    """One audit entry per applied patch; level is the tier right after it."""
    applied = applicable_patches(roster, patches)
    with_tier = last_set_value(applied, "id", "event_time", "event_id", "tier", "_tier_state")
    return (with_tier.select(
        "event_id", F.col("event_time").alias("time"), "user",
        F.lit("Updated student").alias("action"), F.col("id").alias("target"),
        F.coalesce(F.col("_tier_state.v"), F.lit("info")).alias("level"))
        .orderBy(F.desc("time"), F.desc("event_id")))
