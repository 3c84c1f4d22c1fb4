"""riskframe: explainable student-risk analytics on Spark.

The package turns raw learning-platform, campus and academic records into a
student-by-semester panel, profiles and cleans it, derives features and
balanced training sets, trains tree models with per-feature explanations, and
produces risk, cohort and intervention reports in batch and over streams.

Layout:

* ``sources``    declared schemas, table readers and writers
* ``functions``  reusable column expressions (semester labels, rounding, ...)
* ``operators``  DataFrame -> DataFrame building blocks and fitted stages
* ``plans``      whole jobs that read the tables under a root folder
* ``streaming``  Structured Streaming versions of the roster and feed jobs

Scores are decision support for review by qualified staff; nothing here makes
a clinical claim.
"""

__version__ = "0.1.0"
