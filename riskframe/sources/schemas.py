"""Declared schemas of the warehouse tables, the snapshot and the roster.

Each table is a list of ``(column, type, nullable)``. Readers cast every
column to its declared type and fail when a declared column is absent, so a
changed upstream file is caught at the scan rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampNTZType()
GPA = T.DecimalType(3, 2)
SCORE = T.DecimalType(5, 4)

# (column, type, nullable) per warehouse table, in declared column order.
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "student": [
        ("StudentID", S, False), ("FullName", S, False), ("Programme", S, False),
        ("YearOfStudy", I, False), ("Gender", S, False), ("EnrolmentStatus", S, False),
        ("DateOfBirth", DT, False), ("NationalityCode", S, True),
        ("CreatedAt", TS, False), ("UpdatedAt", TS, False),
    ],
    "lms_activity": [
        ("ActivityID", L, False), ("StudentID", S, False), ("WeekOf", DT, False),
        ("LoginFrequency", I, False), ("AssignmentsSubmitted", I, False),
        ("AssignmentsMissed", I, False), ("ForumParticipation", I, False),
        ("SessionDurationAvg", D, True), ("ResourceDownloads", I, False),
        ("QuizAttempts", I, False), ("RecordedAt", TS, False),
    ],
    "academic_record": [
        ("RecordID", L, False), ("StudentID", S, False), ("Semester", S, False),
        ("GPA", GPA, False), ("GPAChange", GPA, True), ("CoursesPassed", I, False),
        ("CoursesFailed", I, False), ("CoursesWithdrawn", I, False),
        ("CreditCompletion", D, True), ("AcademicStanding", S, False),
        ("RecordedAt", TS, False),
    ],
    "campus_behaviour": [
        ("BehaviourID", L, False), ("StudentID", S, False), ("RecordDate", DT, False),
        ("AttendanceRate", D, True), ("LibraryVisits", I, False), ("DiningSwipes", I, False),
        ("LateNightWiFiSessions", I, False), ("RecreationFacilityUse", I, False),
        ("AccommodationSwipes", I, False), ("RecordedAt", TS, False),
    ],
    "risk_prediction": [
        ("PredictionID", L, False), ("StudentID", S, False), ("ModelVersion", S, False),
        ("RiskScore", SCORE, False), ("RiskLabel", S, False), ("RiskThreshold", SCORE, False),
        ("PredictionDate", TS, False), ("SHAPSummary", S, True), ("Reviewed", I, False),
        ("ReviewedBy", L, True), ("ReviewedAt", TS, True),
    ],
    "shap_explanation": [
        ("ExplanationID", L, False), ("PredictionID", L, False), ("FeatureName", S, False),
        ("SHAPValue", D, False), ("FeatureValue", D, True), ("GlobalImportance", D, True),
        ("Rank", I, True),
    ],
    "model_registry": [
        ("ModelID", L, False), ("ModelVersion", S, False), ("Algorithm", S, False),
        ("TrainedOn", DT, False), ("TrainingSetSize", I, True), ("AUC_ROC", SCORE, True),
        ("AUC_PR", SCORE, True), ("F1Score", SCORE, True), ("Recall", SCORE, True),
        ("PrecisionScore", SCORE, True), ("HyperParameters", S, True), ("IsActive", I, False),
        ("Notes", S, True), ("CreatedAt", TS, False),
    ],
    "counsellor": [
        ("CounsellorID", L, False), ("FullName", S, False), ("Email", S, False),
        ("Department", S, True), ("Role", S, False), ("IsActive", I, False),
        ("LastLogin", TS, True), ("CreatedAt", TS, False), ("UpdatedAt", TS, False),
    ],
    "intervention_log": [
        ("LogID", L, False), ("StudentID", S, False), ("PredictionID", L, False),
        ("CounsellorID", L, False), ("ActionTaken", S, False), ("InterventionType", S, False),
        ("DateLogged", TS, False), ("FollowUpDate", DT, True), ("Outcome", S, True),
        ("Notes", S, True),
    ],
    "audit_log": [
        ("AuditID", L, False), ("CounsellorID", L, True), ("Action", S, False),
        ("TargetTable", S, True), ("TargetID", L, True), ("OldValue", S, True),
        ("NewValue", S, True), ("IPAddress", S, True), ("UserAgent", S, True),
        ("Timestamp", TS, False),
    ],
    "processed_features": [
        ("FeatureID", L, False), ("StudentID", S, False), ("SnapshotDate", DT, False),
        ("NormLoginFrequency", D, True), ("NormGPAChange", D, True),
        ("NormAttendanceRate", D, True), ("NormLibraryVisits", D, True),
        ("NormLateNightSessions", D, True), ("NormAssignmentsMissed", D, True),
        ("NormDiningSwipes", D, True), ("NormSessionDuration", D, True),
        ("EngagedBehaviourScore", D, True), ("AcademicDeclineFlag", I, False),
        ("SocialWithdrawalFlag", I, False), ("SMOTESynthetic", I, False),
        ("ProcessedAt", TS, False),
    ],
}

# Warehouse tables in parent-before-child order; reloads clear in reverse.
LOAD_ORDER = [
    "student", "counsellor", "model_registry", "lms_activity", "academic_record",
    "campus_behaviour", "processed_features", "risk_prediction", "shap_explanation",
    "intervention_log", "audit_log",
]

# Primary key column of each warehouse table (its first column).
PRIMARY_KEYS = {name: cols[0][0] for name, cols in WAREHOUSE_COLUMNS.items()}

# Unique keys besides the primary key.
UNIQUE_KEYS = [
    ("lms_activity", ["StudentID", "WeekOf"]),
    ("academic_record", ["StudentID", "Semester"]),
    ("campus_behaviour", ["StudentID", "RecordDate"]),
    ("shap_explanation", ["PredictionID", "FeatureName"]),
    ("model_registry", ["ModelVersion"]),
    ("counsellor", ["Email"]),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("lms_activity", "StudentID", "student", "StudentID"),
    ("campus_behaviour", "StudentID", "student", "StudentID"),
    ("academic_record", "StudentID", "student", "StudentID"),
    ("risk_prediction", "StudentID", "student", "StudentID"),
    ("intervention_log", "StudentID", "student", "StudentID"),
    ("shap_explanation", "PredictionID", "risk_prediction", "PredictionID"),
    ("intervention_log", "PredictionID", "risk_prediction", "PredictionID"),
    ("intervention_log", "CounsellorID", "counsellor", "CounsellorID"),
    ("audit_log", "CounsellorID", "counsellor", "CounsellorID"),
]

# Value rules of the warehouse. ("range", lo, hi) is inclusive; ("in", values)
# is an exact, case-sensitive list; ("min", lo) is a lower bound.
CHECK_RULES = [
    ("student", "YearOfStudy", ("range", 1, 7)),
    ("student", "EnrolmentStatus", ("in", ["Active", "Suspended", "Withdrawn", "Graduated"])),
    ("student", "Gender", ("in", ["Male", "Female", "Non-Binary", "Prefer Not to Say"])),
    ("lms_activity", "LoginFrequency", ("min", 0)),
    ("lms_activity", "AssignmentsMissed", ("min", 0)),
    ("academic_record", "GPA", ("range", 0, 4)),
    ("academic_record", "AcademicStanding",
     ("in", ["Good Standing", "Academic Probation", "Suspended"])),
    ("campus_behaviour", "AttendanceRate", ("range", 0, 100)),
    ("risk_prediction", "RiskScore", ("range", 0, 1)),
    ("risk_prediction", "RiskLabel", ("in", ["High", "Medium", "Low"])),
    ("risk_prediction", "Reviewed", ("in", [0, 1])),
    ("model_registry", "IsActive", ("in", [0, 1])),
    ("model_registry", "Algorithm",
     ("in", ["XGBoost", "RandomForest", "GBTClassifier", "RandomForestClassifier"])),
    ("counsellor", "IsActive", ("in", [0, 1])),
    ("counsellor", "Role", ("in", ["Counsellor", "Admin", "Supervisor"])),
    ("intervention_log", "InterventionType", ("in", ["Immediate", "Proactive", "Preventive"])),
]

# Text length limits of the warehouse.
LENGTH_RULES = [
    ("student", "FullName", 100),
    ("student", "Programme", 100),
]

SNAPSHOT_COLUMNS = [
    ("student_id", S, False), ("name", S, False), ("programme", S, False), ("year", I, False),
    ("gpa_sem1", D, True), ("gpa_sem2", D, True), ("gpa_sem3", D, True),
    ("attendance", I, True), ("lms_logins", I, True), ("facility_access", I, True),
    ("library_visits", I, True), ("after_hours_wifi", I, True),
    ("assignment_submissions", I, True), ("risk_label", S, True),
]

# Columns a snapshot must carry before it can be scored.
SNAPSHOT_REQUIRED = ["student_id", "gpa_sem1", "attendance", "lms_logins"]

SHAP_ELEMENT = T.StructType([
    T.StructField("feature", S), T.StructField("value", D),
    T.StructField("dir", I), T.StructField("feature_value", D),
])

PATCH_FIELDS = [
    ("risk", D), ("tier", S), ("gpa", T.ArrayType(D)), ("attendance", I),
    ("lmsLogins", I), ("facilityAccess", I), ("explanation", S),
    ("intervention", T.ArrayType(S)), ("shap", T.ArrayType(SHAP_ELEMENT)),
]

ROSTER_PATCH_COLUMNS = [
    ("event_id", L, False), ("event_time", TS, False), ("user", S, False), ("id", S, False),
    ("set_fields", T.ArrayType(S), False),
] + [(name, dtype, True) for name, dtype in PATCH_FIELDS]

ALL_COLUMNS = dict(WAREHOUSE_COLUMNS)
ALL_COLUMNS["student_snapshot"] = SNAPSHOT_COLUMNS
ALL_COLUMNS["roster_patch"] = ROSTER_PATCH_COLUMNS


def struct_type(name: str, all_nullable: bool = True) -> T.StructType:
    """The declared schema of a table as a StructType.

    Raw files may hold nulls anywhere, so readers use nullable fields; the
    not-null rules are checked by the quality jobs instead.
    """
    return T.StructType([
        T.StructField(col, dtype, True if all_nullable else nullable)
        for col, dtype, nullable in ALL_COLUMNS[name]
    ])


def not_null_columns(name: str) -> list[str]:
    return [col for col, _, nullable in ALL_COLUMNS[name] if not nullable]
