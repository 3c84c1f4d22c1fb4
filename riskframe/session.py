"""Session construction and the shared work folder.

Jobs that write intermediate tables or checkpoints use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state grows with the data and belongs on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, registered as its checkpoint folder; a cluster session
    without it is an error, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark's own checkpoint folder is a new one in every
    # session, and stores must be found again by later sessions.
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by "
                "all executors")
        current = tempfile.mkdtemp(prefix="riskframe-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder for one run of one job; Spark's writers create it."""
    return f"{work_dir(spark)}/riskframe-out/{name}/{uuid.uuid4().hex}"
