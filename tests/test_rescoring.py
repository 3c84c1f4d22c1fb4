import datetime as dt

import pytest

from riskframe.operators.roster import DEFAULT_ACTIONS
from riskframe.plans import rescoring_jobs
from riskframe.plans.roster_jobs import current_roster
from riskframe.sources.tables import MissingColumnsError, read_table

MEASURES = ["gpa", "attendance", "lmsLogins", "facilityAccess"]


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rescored(spark, root):
    return {row.id: row for row in rescoring_jobs.rescore_roster(spark, root).collect()}


def test_every_record_is_explained(rescored):
    sizes = {"high": "Immediate", "medium": "Proactive", "low": "Preventive"}
    for row in rescored.values():
        assert 0 <= row.risk <= 1 and row.lastUpdated == dt.date(2027, 1, 1)
        assert len(row.shap) == 6 and all(c.feature_value is not None for c in row.shap)
        assert row.intervention == DEFAULT_ACTIONS[sizes[row.tier]]


def test_missing_models_and_features_are_named(spark, root, data_root):
    with pytest.raises(LookupError, match="no model"):
        rescoring_jobs.rescore_with_saved_model(spark, f"{data_root}/odd")
    with pytest.raises(MissingColumnsError, match="shoe_size"):
        rescoring_jobs.record_features(current_roster(spark, root),
                                       read_table(spark, root, "student_snapshot"), ["shoe_size"])
