"""Shared plumbing for the job entry points.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
raw tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import panel as panel_ops
from riskframe.sources.tables import file_state, read_table, table_path


_PANELS: dict[tuple, DataFrame] = {}


class Tables:
    """Lazy, declared-schema access to the raw tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        self.__dict__[name] = df
        return df

    @cached_property
    def panel(self) -> DataFrame:
        """The labelled student-by-semester panel, before imputation.

        About thirty jobs (profiles, fits, preparation) start from the panel,
        and fitted stages read it once to fit and once to apply. It is one row
        per student and semester, far smaller than the facts it aggregates,
        so it is persisted (memory, spilling to disk) once per session, root and
        state of its files; blocks lost with an executor are recomputed from lineage.
        ``release_panels`` frees it.
        """
        sources = ("academic_record", "lms_activity", "campus_behaviour", "student",
                   "risk_prediction")
        key = (self.spark.sparkContext.applicationId, self.root,
               tuple(file_state(self.spark, table_path(self.root, name)) for name in sources))
        df = _PANELS.get(key)
        if df is None or df.sparkSession is not self.spark:
            df = panel_ops.student_semester_panel(
                self.academic_record, self.lms_activity, self.campus_behaviour,
                self.student, self.risk_prediction)
            _PANELS[key] = df
        # Clearing the session's cache drops the rows, but not this entry.
        if df.storageLevel == StorageLevel.NONE:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return df


def release_panels() -> None:
    """Unpersist every panel kept by this process."""
    for df in _PANELS.values():
        df.unpersist()
    _PANELS.clear()
