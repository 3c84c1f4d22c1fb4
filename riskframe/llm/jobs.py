"""Training-data jobs over the tables of one folder, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (chat, exact_dedup, licences, manifest, minhash, mixing, neighbours,
                           packing, page_text, quality, search, simhash, warc)
from riskframe.llm.common import read


def rank_file() -> str:
    """Vocabulary of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = warc.write_archives(read(spark, root, "pages"))
    records = warc.read_archives(spark, path, with_payload=False)
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "url")


def held_out(doc_id: str = "doc_id"):
    """Documents that no quality model learns from: a third, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.FactorisationMachine:
    return quality.train(docs, read(spark, root, "labels").filter(~held_out()))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from labels of those not held out."""
    docs = read(spark, root, "documents")
    score = quality.quality_score(quality_model(spark, docs, root), spark)
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return (exact_dedup.duplicate_groups(read(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are the text of a known licence."""
    found = licences.find_licences(read(spark, root, "documents"), licences.known_licences(spark))
    return found.withColumnRenamed("id", "doc_id")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(read(spark, root, "documents"), rank_file(), with_ids=False)
    return pieces.drop("ids").withColumnRenamed("id", "doc_id")


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    found = neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def render_chats(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations that no longer one contains, as training text."""
    return (chat.maximal_conversations(read(spark, root, "conversations"))
            .withColumnRenamed("id", "conv_id"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return page_text.extract_text(read(spark, root, "pages")).withColumnRenamed("id", "page_id")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document to bring its source near its target, and when."""
    return mixing.with_positions(mixing.mix(read(spark, root, "documents"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies",
        "positions")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(read(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether a damaged copy of the table passes it.

    In the damaged copy, half of the documents (by the checksum of their id) have lost their
    line breaks, as happens when texts pass through careless tools.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = manifest.row_digest([*map(F.col, columns[:-1]), text])
    proofs = manifest.prove_rows(read(spark, root, "documents"), columns, carry={"copy": copy})
    return (proofs.withColumn("folded_root", manifest.folded("copy", "path"))
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                    manifest.proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to find leaked passages."""
    found = search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"),
                        "score")


def find_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word passages."""
    found = minhash.near_duplicates(read(spark, root, "documents"), shingle_words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")
