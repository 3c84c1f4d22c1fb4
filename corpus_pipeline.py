"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return
the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from riskframe.llm.common import in_written_order, read, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labels of the folder, accepts."""
    model = jobs.quality_model(spark, docs, sf_dir)
    return docs.filter(quality.quality_score(model, spark) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of similar texts."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share asks for, in training order."""
    return mixing.in_training_order(docs, mixing.mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one length, as pieces with their tokens, numbered in training order."""
    return packing.pack_documents(in_written_order(docs), jobs.rank_file())


STAGES = [("quality", keep_good), ("exact duplicates", drop_copies),
          ("near duplicates", drop_near_copies), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each from the written result of the last."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
