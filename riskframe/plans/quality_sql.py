"""Reference SQL (DuckDB dialect) for the quality jobs in ``quality_jobs``."""

CHECK_DOMAINS_SQL = """
SELECT 'student' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'FullName' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE FullName IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'Programme' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Programme IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'YearOfStudy' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE YearOfStudy IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'Gender' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Gender IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'EnrolmentStatus' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE EnrolmentStatus IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'DateOfBirth' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE DateOfBirth IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'CreatedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CreatedAt IS NULL) AS violations FROM student
UNION ALL SELECT 'student' AS table_name, 'UpdatedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE UpdatedAt IS NULL) AS violations FROM student
UNION ALL SELECT 'student', 'YearOfStudy', 'check', count(*) FILTER (WHERE YearOfStudy < 1 OR YearOfStudy > 7) FROM student
UNION ALL SELECT 'student', 'EnrolmentStatus', 'check', count(*) FILTER (WHERE EnrolmentStatus NOT IN ('Active', 'Suspended', 'Withdrawn', 'Graduated')) FROM student
UNION ALL SELECT 'student', 'Gender', 'check', count(*) FILTER (WHERE Gender NOT IN ('Male', 'Female', 'Non-Binary', 'Prefer Not to Say')) FROM student
UNION ALL SELECT 'student', 'FullName', 'length', count(*) FILTER (WHERE length(FullName) > 100) FROM student
UNION ALL SELECT 'student', 'Programme', 'length', count(*) FILTER (WHERE length(Programme) > 100) FROM student
UNION ALL SELECT 'counsellor' AS table_name, 'CounsellorID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CounsellorID IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'FullName' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE FullName IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'Email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Email IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'Role' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Role IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'IsActive' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE IsActive IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'CreatedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CreatedAt IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor' AS table_name, 'UpdatedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE UpdatedAt IS NULL) AS violations FROM counsellor
UNION ALL SELECT 'counsellor', 'IsActive', 'check', count(*) FILTER (WHERE IsActive NOT IN (0, 1)) FROM counsellor
UNION ALL SELECT 'counsellor', 'Role', 'check', count(*) FILTER (WHERE Role NOT IN ('Counsellor', 'Admin', 'Supervisor')) FROM counsellor
UNION ALL SELECT 'model_registry' AS table_name, 'ModelID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ModelID IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry' AS table_name, 'ModelVersion' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ModelVersion IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry' AS table_name, 'Algorithm' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Algorithm IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry' AS table_name, 'TrainedOn' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE TrainedOn IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry' AS table_name, 'IsActive' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE IsActive IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry' AS table_name, 'CreatedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CreatedAt IS NULL) AS violations FROM model_registry
UNION ALL SELECT 'model_registry', 'IsActive', 'check', count(*) FILTER (WHERE IsActive NOT IN (0, 1)) FROM model_registry
UNION ALL SELECT 'model_registry', 'Algorithm', 'check', count(*) FILTER (WHERE Algorithm NOT IN ('XGBoost', 'RandomForest', 'GBTClassifier', 'RandomForestClassifier')) FROM model_registry
UNION ALL SELECT 'lms_activity' AS table_name, 'ActivityID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ActivityID IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'WeekOf' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE WeekOf IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'LoginFrequency' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE LoginFrequency IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'AssignmentsSubmitted' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE AssignmentsSubmitted IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'AssignmentsMissed' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE AssignmentsMissed IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'ForumParticipation' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ForumParticipation IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'ResourceDownloads' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ResourceDownloads IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'QuizAttempts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE QuizAttempts IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity' AS table_name, 'RecordedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecordedAt IS NULL) AS violations FROM lms_activity
UNION ALL SELECT 'lms_activity', 'LoginFrequency', 'check', count(*) FILTER (WHERE LoginFrequency < 0) FROM lms_activity
UNION ALL SELECT 'lms_activity', 'AssignmentsMissed', 'check', count(*) FILTER (WHERE AssignmentsMissed < 0) FROM lms_activity
UNION ALL SELECT 'academic_record' AS table_name, 'RecordID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecordID IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'Semester' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Semester IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'GPA' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE GPA IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'CoursesPassed' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CoursesPassed IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'CoursesFailed' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CoursesFailed IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'CoursesWithdrawn' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CoursesWithdrawn IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'AcademicStanding' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE AcademicStanding IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record' AS table_name, 'RecordedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecordedAt IS NULL) AS violations FROM academic_record
UNION ALL SELECT 'academic_record', 'GPA', 'check', count(*) FILTER (WHERE GPA < 0 OR GPA > 4) FROM academic_record
UNION ALL SELECT 'academic_record', 'AcademicStanding', 'check', count(*) FILTER (WHERE AcademicStanding NOT IN ('Good Standing', 'Academic Probation', 'Suspended')) FROM academic_record
UNION ALL SELECT 'campus_behaviour' AS table_name, 'BehaviourID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE BehaviourID IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'RecordDate' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecordDate IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'LibraryVisits' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE LibraryVisits IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'DiningSwipes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE DiningSwipes IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'LateNightWiFiSessions' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE LateNightWiFiSessions IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'RecreationFacilityUse' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecreationFacilityUse IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'AccommodationSwipes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE AccommodationSwipes IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour' AS table_name, 'RecordedAt' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RecordedAt IS NULL) AS violations FROM campus_behaviour
UNION ALL SELECT 'campus_behaviour', 'AttendanceRate', 'check', count(*) FILTER (WHERE AttendanceRate < 0 OR AttendanceRate > 100) FROM campus_behaviour
UNION ALL SELECT 'risk_prediction' AS table_name, 'PredictionID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE PredictionID IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'ModelVersion' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ModelVersion IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'RiskScore' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RiskScore IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'RiskLabel' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RiskLabel IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'RiskThreshold' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE RiskThreshold IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'PredictionDate' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE PredictionDate IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction' AS table_name, 'Reviewed' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Reviewed IS NULL) AS violations FROM risk_prediction
UNION ALL SELECT 'risk_prediction', 'RiskScore', 'check', count(*) FILTER (WHERE RiskScore < 0 OR RiskScore > 1) FROM risk_prediction
UNION ALL SELECT 'risk_prediction', 'RiskLabel', 'check', count(*) FILTER (WHERE RiskLabel NOT IN ('High', 'Medium', 'Low')) FROM risk_prediction
UNION ALL SELECT 'risk_prediction', 'Reviewed', 'check', count(*) FILTER (WHERE Reviewed NOT IN (0, 1)) FROM risk_prediction
UNION ALL SELECT 'shap_explanation' AS table_name, 'ExplanationID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ExplanationID IS NULL) AS violations FROM shap_explanation
UNION ALL SELECT 'shap_explanation' AS table_name, 'PredictionID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE PredictionID IS NULL) AS violations FROM shap_explanation
UNION ALL SELECT 'shap_explanation' AS table_name, 'FeatureName' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE FeatureName IS NULL) AS violations FROM shap_explanation
UNION ALL SELECT 'shap_explanation' AS table_name, 'SHAPValue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE SHAPValue IS NULL) AS violations FROM shap_explanation
UNION ALL SELECT 'intervention_log' AS table_name, 'LogID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE LogID IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'StudentID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE StudentID IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'PredictionID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE PredictionID IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'CounsellorID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE CounsellorID IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'ActionTaken' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ActionTaken IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'InterventionType' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE InterventionType IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log' AS table_name, 'DateLogged' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE DateLogged IS NULL) AS violations FROM intervention_log
UNION ALL SELECT 'intervention_log', 'InterventionType', 'check', count(*) FILTER (WHERE InterventionType NOT IN ('Immediate', 'Proactive', 'Preventive')) FROM intervention_log
UNION ALL SELECT 'audit_log' AS table_name, 'AuditID' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE AuditID IS NULL) AS violations FROM audit_log
UNION ALL SELECT 'audit_log' AS table_name, 'Action' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Action IS NULL) AS violations FROM audit_log
UNION ALL SELECT 'audit_log' AS table_name, 'Timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE Timestamp IS NULL) AS violations FROM audit_log
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'student' AS table_name, 'StudentID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT StudentID, count(*) AS n FROM student GROUP BY StudentID HAVING count(*) > 1)
UNION ALL SELECT 'counsellor' AS table_name, 'CounsellorID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT CounsellorID, count(*) AS n FROM counsellor GROUP BY CounsellorID HAVING count(*) > 1)
UNION ALL SELECT 'model_registry' AS table_name, 'ModelID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT ModelID, count(*) AS n FROM model_registry GROUP BY ModelID HAVING count(*) > 1)
UNION ALL SELECT 'lms_activity' AS table_name, 'ActivityID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT ActivityID, count(*) AS n FROM lms_activity GROUP BY ActivityID HAVING count(*) > 1)
UNION ALL SELECT 'academic_record' AS table_name, 'RecordID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT RecordID, count(*) AS n FROM academic_record GROUP BY RecordID HAVING count(*) > 1)
UNION ALL SELECT 'campus_behaviour' AS table_name, 'BehaviourID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT BehaviourID, count(*) AS n FROM campus_behaviour GROUP BY BehaviourID HAVING count(*) > 1)
UNION ALL SELECT 'risk_prediction' AS table_name, 'PredictionID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT PredictionID, count(*) AS n FROM risk_prediction GROUP BY PredictionID HAVING count(*) > 1)
UNION ALL SELECT 'shap_explanation' AS table_name, 'ExplanationID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT ExplanationID, count(*) AS n FROM shap_explanation GROUP BY ExplanationID HAVING count(*) > 1)
UNION ALL SELECT 'intervention_log' AS table_name, 'LogID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT LogID, count(*) AS n FROM intervention_log GROUP BY LogID HAVING count(*) > 1)
UNION ALL SELECT 'audit_log' AS table_name, 'AuditID' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT AuditID, count(*) AS n FROM audit_log GROUP BY AuditID HAVING count(*) > 1)
UNION ALL SELECT 'lms_activity' AS table_name, 'StudentID,WeekOf' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT StudentID, WeekOf, count(*) AS n FROM lms_activity GROUP BY StudentID, WeekOf HAVING count(*) > 1)
UNION ALL SELECT 'academic_record' AS table_name, 'StudentID,Semester' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT StudentID, Semester, count(*) AS n FROM academic_record GROUP BY StudentID, Semester HAVING count(*) > 1)
UNION ALL SELECT 'campus_behaviour' AS table_name, 'StudentID,RecordDate' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT StudentID, RecordDate, count(*) AS n FROM campus_behaviour GROUP BY StudentID, RecordDate HAVING count(*) > 1)
UNION ALL SELECT 'shap_explanation' AS table_name, 'PredictionID,FeatureName' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT PredictionID, FeatureName, count(*) AS n FROM shap_explanation GROUP BY PredictionID, FeatureName HAVING count(*) > 1)
UNION ALL SELECT 'model_registry' AS table_name, 'ModelVersion' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT ModelVersion, count(*) AS n FROM model_registry GROUP BY ModelVersion HAVING count(*) > 1)
UNION ALL SELECT 'counsellor' AS table_name, 'Email' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS excess_rows FROM (SELECT Email, count(*) AS n FROM counsellor GROUP BY Email HAVING count(*) > 1)
UNION ALL SELECT 'model_registry', 'IsActive=1', CASE WHEN a > 1 THEN 1 ELSE 0 END, CASE WHEN a > 1 THEN a - 1 ELSE 0 END FROM (SELECT count(*) FILTER (WHERE IsActive = 1) AS a FROM model_registry)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'lms_activity' AS child_table, 'StudentID' AS child_column, 'student' AS parent_table, count(*) AS orphan_rows FROM lms_activity WHERE StudentID IS NOT NULL AND StudentID NOT IN (SELECT StudentID FROM student WHERE StudentID IS NOT NULL)
UNION ALL SELECT 'campus_behaviour' AS child_table, 'StudentID' AS child_column, 'student' AS parent_table, count(*) AS orphan_rows FROM campus_behaviour WHERE StudentID IS NOT NULL AND StudentID NOT IN (SELECT StudentID FROM student WHERE StudentID IS NOT NULL)
UNION ALL SELECT 'academic_record' AS child_table, 'StudentID' AS child_column, 'student' AS parent_table, count(*) AS orphan_rows FROM academic_record WHERE StudentID IS NOT NULL AND StudentID NOT IN (SELECT StudentID FROM student WHERE StudentID IS NOT NULL)
UNION ALL SELECT 'risk_prediction' AS child_table, 'StudentID' AS child_column, 'student' AS parent_table, count(*) AS orphan_rows FROM risk_prediction WHERE StudentID IS NOT NULL AND StudentID NOT IN (SELECT StudentID FROM student WHERE StudentID IS NOT NULL)
UNION ALL SELECT 'intervention_log' AS child_table, 'StudentID' AS child_column, 'student' AS parent_table, count(*) AS orphan_rows FROM intervention_log WHERE StudentID IS NOT NULL AND StudentID NOT IN (SELECT StudentID FROM student WHERE StudentID IS NOT NULL)
UNION ALL SELECT 'shap_explanation' AS child_table, 'PredictionID' AS child_column, 'risk_prediction' AS parent_table, count(*) AS orphan_rows FROM shap_explanation WHERE PredictionID IS NOT NULL AND PredictionID NOT IN (SELECT PredictionID FROM risk_prediction WHERE PredictionID IS NOT NULL)
UNION ALL SELECT 'intervention_log' AS child_table, 'PredictionID' AS child_column, 'risk_prediction' AS parent_table, count(*) AS orphan_rows FROM intervention_log WHERE PredictionID IS NOT NULL AND PredictionID NOT IN (SELECT PredictionID FROM risk_prediction WHERE PredictionID IS NOT NULL)
UNION ALL SELECT 'intervention_log' AS child_table, 'CounsellorID' AS child_column, 'counsellor' AS parent_table, count(*) AS orphan_rows FROM intervention_log WHERE CounsellorID IS NOT NULL AND CounsellorID NOT IN (SELECT CounsellorID FROM counsellor WHERE CounsellorID IS NOT NULL)
UNION ALL SELECT 'audit_log' AS child_table, 'CounsellorID' AS child_column, 'counsellor' AS parent_table, count(*) AS orphan_rows FROM audit_log WHERE CounsellorID IS NOT NULL AND CounsellorID NOT IN (SELECT CounsellorID FROM counsellor WHERE CounsellorID IS NOT NULL)
"""
