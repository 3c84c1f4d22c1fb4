"""Intake of snapshot CSV files: records that can be read are scored, the others are kept.

A damaged record costs nobody else anything: it is written with its file, its text and the
reason, so that it can be mended and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import roster as ro
from riskframe.operators import snapshot as sn
from riskframe.operators.scoring import risk_score_and_tier
from riskframe.sources.schemas import SNAPSHOT_COLUMNS
from riskframe.sources.tables import CSV_OPTIONS, file_state
from riskframe.streaming.jobs import run_available

FIELDS = [name for name, _, _ in SNAPSHOT_COLUMNS]
# Spark hands over a record's text only where its fields don't fill the schema. Fields that no
# record has make it do so every time.
SPARE = ["_spare1", "_spare2", "_spare3"]
RESULT_SCHEMA = ("student_id string, name string, accepted boolean, reason string, risk double, "
                 "tier string")
RESULT = [column.split()[0] for column in RESULT_SCHEMA.split(", ")]


def csv_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the records of the folder's CSV files: fields as text, ``file`` and ``text``."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*FIELDS, *SPARE, "_text"]])
    # A field of one NUL character isn't text that anyone writes; only absence gives null.
    reader = (spark.readStream.schema(schema).options(**{**CSV_OPTIONS, "nullValue": "\0"})
              .option("header", True).option("columnNameOfCorruptRecord", "_text")
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # With all spare fields filled, the text is put together again from the fields.
    text = F.coalesce("_text", F.to_csv(F.struct(*FIELDS, *SPARE)))
    return reader.csv(folder).select(*FIELDS, F.col("_metadata.file_path").alias("file"),
                                     text.alias("text"))


def field_count(text: Column) -> Column:
    """Fields of a CSV record. Commas in a field that began with a quote don't part fields."""
    start = F.struct(F.lit(0).alias("fields"), F.lit(False).alias("quoted"))

    def step(state: Column, piece: Column) -> Column:
        odd = (F.length(piece) - F.length(F.replace(piece, F.lit('"'), F.lit("")))) % 2 == 1
        quoted = F.when(state["quoted"], ~odd).otherwise(piece.startswith('"') & odd)
        return F.struct((state["fields"] + F.when(state["quoted"], 0).otherwise(1)).alias("fields"),
                        quoted.alias("quoted"))

    return F.aggregate(F.split(text, ","), start, step)["fields"]


def reject_reason() -> Column:
    """Why a record can't be read: its field count or the first field of another type."""
    wrong = [F.when(F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull(), F.lit(name))
             for name, dtype, _ in SNAPSHOT_COLUMNS if not isinstance(dtype, T.StringType)]
    return F.when(field_count(F.col("text")) != len(FIELDS), "field count").otherwise(F.coalesce(*wrong))


def scored_records(accepted: DataFrame, model) -> DataFrame:
    """Typed snapshot rows with ``risk`` and ``tier``; a missing measure counts as 0."""
    vector = F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("double") for c in model.features])
    rows = sn.engineered(accepted).withColumn("features", vector)
    return risk_score_and_tier(model.probabilities(rows)).select(*accepted.columns, "risk", "tier")


def intake_stream(spark: SparkSession, folder: str, model, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the CSV files that have come to ``folder`` since the last run.

    Every micro-batch writes, under its own number, ``records`` (all of them with their
    outcome), ``roster`` (accepted ones as roster records), ``rejected`` (file, text and
    reason) and ``files`` (counts per file). A batch that is repeated after a stop replaces
    its own output, so no record is lost or counted twice. A folder without files, or
    without records, gives no rows. Returns one row per record of all runs so far.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, what: str) -> DataFrame:
            path = f"{out_dir}/{what}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        judged = write(batch.withColumn("reason", reject_reason()), "judged")
        typed = [F.col(name).cast(dtype).alias(name) for name, dtype, _ in SNAPSHOT_COLUMNS]
        accepted = write(scored_records(judged.filter("reason IS NULL").select(*typed), model),
                         "accepted")
        rejected = judged.filter("reason IS NOT NULL")
        outcome = accepted.withColumns({"accepted": F.lit(True), "reason": F.lit(None).cast("string")})
        refused = rejected.select("student_id", "name", "reason", F.lit(False).alias("accepted"))
        write(outcome.select(*RESULT).unionByName(refused, allowMissingColumns=True), "records")
        write(ro.ingest_snapshot(accepted, "risk", "tier").distinct(), "roster")
        write(rejected.select("file", "text", "reason"), "rejected")
        write(judged.groupBy("file").agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                                         F.count("reason").alias("rejected")), "files")

    records = csv_records(spark, folder, max_files_per_trigger)
    run_available(records.writeStream.foreachBatch(take_in), f"{out_dir}/checkpoint", "snapshot_intake")
    path = f"{out_dir}/records"
    if file_state(spark, path) is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.parquet(path).select(*RESULT)
