"""Chat transcripts without the snapshots that a longer conversation already contains.

Chat services often log a conversation again after each turn, so that most logged
conversations are the beginning of a longer one. Every beginning gets a rolling hash. A
conversation whose whole hash is the hash of a longer one's beginning is left out by an
anti join, and the others are rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved

PREFIX = ["turns", "hash1", "hash2"]


def _turn_digest(role: Column, text: Column) -> Column:
    """Digest of one turn that tells a null role or text from an empty one."""
    marked = [F.when(value.isNull(), F.lit("-")).otherwise(
        F.concat(F.lit("+"), F.length(value).cast("string"), F.lit(":"), value))
        for value in (role, text)]
    return F.sha2(F.concat(*marked), 256)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Rolling hash after each turn of each conversation, and whether the turn is the last.

    The hash adds up two 64-bit hashes of (place, turn), so that a running sum over
    the sorted turns yields all beginnings of a conversation in one pass.
    """
    order = Window.partitionBy("conv").orderBy("turn", "digest")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select("conv", "turn", "digest").distinct().withColumn(
        "turns", F.row_number().over(order))
    sums = {f"hash{i}": F.sum(F.xxhash64(F.lit(i), "turns", "digest").cast("decimal(20,0)"))
            .over(running) for i in (1, 2)}
    return (placed.withColumns(sums)
            .withColumn("last", F.lead("turns").over(order).isNull())
            .select("conv", *PREFIX, "last"))


def render(turns: Column, start: str = "<|im_start|>", end: str = "<|im_end|>") -> Column:
    """Turns (array of role and text) as one text, each between a start and an end mark.

    Marks that a turn's own text holds are taken apart by a space, so that it can't pose
    as another turn.
    """
    def plain(value: Column) -> Column:
        for mark in (start, end):
            value = F.replace(value, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return value

    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit(start), plain(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("\n"),
        plain(F.coalesce(turn["text"], F.lit(""))), F.lit(f"{end}\n"))), "")


def maximal_conversations(conversations: DataFrame, id_col: str = "conv_id",
                          turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """Render every conversation that isn't the beginning of another one.

    Returns ``id``, ``turns`` (their number), ``copies`` (conversations that are turn by turn
    the same; the smallest id stands for them) and ``text``. Turns are sorted by number, those
    with one number by digest, nulls first; repeated rows count once. A null role reads
    "unknown" and a null text is empty, but neither equals a turn that says so. Rows without
    a conversation id form one conversation. An empty table gives an empty result.
    """
    turns = conversations.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    turns = turns.withColumn("digest", _turn_digest(F.col("role"), F.col("text")))
    prefixes = saved(prefix_hashes(turns), "turn-prefixes")
    whole = (prefixes.filter("last").groupBy(*PREFIX)
             .agg(F.min("conv").alias("conv"), F.count("*").alias("copies")))
    beginnings = prefixes.filter("not last").select(*PREFIX).distinct()
    kept = saved(whole.join(beginnings, PREFIX, "left_anti").select("conv", "turns", "copies"),
                 "maximal-conversations").withColumnRenamed("conv", "kept")
    return (turns.join(kept, turns["conv"].eqNullSafe(kept["kept"]))
            .groupBy("conv", "turns", "copies")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "digest", "role", "text")))
                 .alias("all"))
            .select(F.col("conv").alias("id"), "turns", "copies",
                    render(F.col("all")).alias("text")))
