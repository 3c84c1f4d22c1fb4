"""Exact duplicates found by naming blocks of text with integers.

Texts are cut into fixed-size blocks. The distinct blocks are sorted and each
gets an integer name. Adjacent names are then paired, and the distinct pairs get
names in turn, until one name per document is left. Two texts have the same last
name exactly when they are equal byte by byte: names stand for contents, not for
hashes, so nothing can collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import null_safe, saved

BLOCK_BYTES = 4096


def text_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8 as lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per block: document, position, number of blocks and content."""
    body = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body"),
                        F.unhex(text_digest(text_col)).alias("digest"))
    count = F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))
    return (texts.select("id", "digest", count.alias("blocks"), F.posexplode(pieces)
                         .alias("pos", "block"))
            .withColumns({"key1": F.xxhash64("block"), "key2": F.xxhash64(F.lit(1), "block")}))


def _name(values: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` in sorted order with an integer name each.

    Equal rows meet in one task after map-side combining, so a value that a third
    of all rows share costs each task one row.
    """
    return (values.select(*columns).distinct().sortWithinPartitions(*columns)
            .withColumn("name", F.monotonically_increasing_id()))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block's content by its name.

    Contents are compared once, when they are named. Occurrences then find their
    name by a 128-bit key, after a check that no two named blocks share one.
    """
    names = saved(_name(blocks, ["key1", "key2", "block"]).drop("block"), "block-names")
    if not names.groupBy("key1", "key2").count().filter("count > 1").isEmpty():
        raise RuntimeError("two different blocks share a lookup key; choose another block size")
    return saved(blocks.drop("block").join(names, ["key1", "key2"])
                 .select("id", "digest", "blocks", "pos", "name"), "named-blocks")


def _name_pairs(nodes: DataFrame) -> DataFrame:
    """Name adjacent pairs of names; an odd last name is paired with nothing (-1)."""
    side = F.col("pos") % 2
    pairs = saved(
        nodes.groupBy("id", "digest", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
        .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
             F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")),
        "pairs")
    names = saved(_name(pairs, ["left", "right"]), "pair-names")
    return saved(pairs.join(names, ["left", "right"])
                 .select("id", "digest", "blocks", "pos", "name"), "named-pairs")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose whole texts are equal; the largest id of a group stays.

    Returns per document ``id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null texts equal empty ones. A null id is kept only when no
    row of its group has an id. Rows that repeat both id and text count as one
    document; rows that repeat an id with another text are judged apart. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    nodes = _name_blocks(_blocks(docs, id_col, text_col, block_bytes))
    done, width = nodes.filter("blocks = 1"), 1
    most = nodes.agg(F.max("blocks")).first()[0] or 1
    while width < most:
        width *= 2
        nodes = _name_pairs(nodes.filter(F.col("blocks") > width // 2))
        done = done.union(nodes.filter(F.col("blocks") <= width))
    roots = done.select("id", "digest", "blocks", "name").distinct()
    # The number of blocks tells names of different rounds apart.
    groups = saved(roots.groupBy("blocks", "name")
                   .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                   "text-groups")
    return (roots.join(groups, ["blocks", "name"])
            .select("id", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    Of rows that repeat id and text, the first by their other columns stays.
    """
    kept = duplicate_groups(docs, id_col, text_col, block_bytes).filter("kept")
    # The row travels as one column, so that its own column names can't clash with ours.
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    rows = docs.select(F.struct("*").alias("row"), F.to_json(others).alias("others"),
                       F.col(id_col).alias("of"), text_digest(text_col).alias("digest"))
    rows = rows.join(kept, null_safe(rows, kept, {"of": "id", "digest": "text_sha256"}),
                     "left_semi")
    first = Window.partitionBy("of", "digest").orderBy("others")
    return rows.withColumn("copy", F.row_number().over(first)).filter("copy = 1").select("row.*")
