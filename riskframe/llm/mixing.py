"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a schedule of weights over the course of training. Its integral up to
a moment is the share of tokens the source should have supplied by then. Every copy of
a document takes the next stretch of its source's supply, and the inverse of that
cumulative demand gives the moment at which the copy is due. Sorting by that moment
yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``start_weight`` and ``end_weight`` to one row per ``source``.

    In code point order, nulls last, sources weigh 1, 2, ... ``cycle``, repeating. Early
    training leans to the light sources and late training to the heavy ones; over the
    whole course each source has its own weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = (F.row_number().over(order) - 1) % cycle + 1
    tilt = (weight - (cycle + 1) / 2) / cycle
    return sources.withColumns({"start_weight": weight * (1 - tilt),
                                "end_weight": weight * (1 + tilt)})


def water_fill(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, within its limit.

    A source supplies at most ``most_copies`` times its size. What is above goes to the
    others by weight until none is above: sources sorted by limit per weight reach their
    limits in that order, so one running sum finds the level at which all others stop.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    limit = F.col("source_size") * most_copies
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (sources.withColumns({"weight": weight, "limit": limit.cast("double")})
              .withColumns({"given": F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
                            "lighter": F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
                            "words": F.sum("source_size").over(whole),
                            "weights": F.sum("weight").over(whole)})
              .withColumn("level", (F.col("words") - F.col("given"))
                          / (F.col("weights") - F.col("lighter")))
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                F.col("level"))).over(whole)))
    return filled.withColumn("target", F.least("limit", F.col("level") * F.col("weight"))).select(
        *sources.columns, "target")


def due(supplied: Column, start_weight: Column, end_weight: Column) -> Column:
    """Moment (0 to 1) at which a source has supplied this share of its target.

    The weight runs evenly from start to end, so demand is a quadratic in time and its
    inverse a square root.
    """
    mean = (start_weight + end_weight) / 2
    slope = end_weight - start_weight
    root = F.sqrt(start_weight * start_weight + 2 * slope * mean * supplied)
    return 2 * mean * supplied / (start_weight + root)


def _closing_copies(placed: DataFrame, most_copies: int) -> DataFrame:
    """How many documents of each size fill what every source still misses.

    Returns ``of`` (the source), ``of_size`` and ``wanted``. Sizes are taken from the longest
    down, each as often as it fits. Only their counts are gathered per source, at most one
    per length a document can have.
    """
    gaps = placed.groupBy("source").agg(
        F.greatest(F.first("extra") - F.sum(F.col("again") * F.col("size")), F.lit(0.0))
        .alias("gap")).withColumnRenamed("source", "of")
    free = placed.filter((F.col("size") > 0) & (F.col("whole") + F.col("again") < most_copies))
    sizes = free.groupBy("source", "size").agg(F.count("*").alias("free"))
    sizes = (sizes.join(gaps, sizes["source"].eqNullSafe(gaps["of"])).filter("size < 2 * gap")
             .groupBy("of").agg(F.first("gap").alias("gap"),
                                F.expr("sort_array(collect_list(struct(size, free)), false)")
                                .alias("sizes")))
    filled = sizes.withColumn("filled", F.expr("""
        aggregate(sizes, struct(gap as gap, cast(array() as array<struct<size: bigint, free: bigint,
                                                                        wanted: bigint>>) as sizes),
            (done, next) -> struct(
                done.gap - next.size * least(next.free, floor(done.gap / next.size)) as gap,
                array_append(done.sizes, struct(next.size as size, next.free as free,
                    least(next.free, floor(done.gap / next.size)) as wanted)) as sizes))"""))
    return saved(filled.selectExpr("of", "filled.gap", "filled.sizes", """
        array_min(transform(filter(filled.sizes, s -> s.wanted < s.free and s.size < 2 * filled.gap),
                            s -> struct(abs(filled.gap - s.size), s.size as size))).size as last""")
                 .selectExpr("of", "last", "inline(sizes)")
                 .selectExpr("of", "size as of_size",
                             "wanted + if(size <=> last, 1, 0) as wanted").filter("wanted > 0"),
                 "closing-copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        most_copies: int = MOST_COPIES, weigh=repeating_weights, chunks: int = 1024) -> DataFrame:
    """Decide how often each document is taken, and where its copies come in training.

    Returns per row ``id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` (words with repeats), ``before`` (words its source supplied
    before it in one pass) and the source's weights. ``weigh`` adds ``start_weight`` and
    ``end_weight`` to the table of sources.

    Within a source, documents stand in an order drawn by hash. All get the whole part of
    target / size as copies; one more copy goes to those in front, as far as the target
    reaches. What is still missing then is less than one document's words, and is filled
    with further copies, longest first; a last one may exceed it if that comes nearer.
    Null texts have no words, and documents without words are taken once. Null sources
    are a source. Rows with equal id and
    size are exchangeable. The same rows always give the same mix.

    A source's running word count is summed in two steps, over ``chunks`` parts and within
    each, so a source with a third of all rows is spread over many tasks.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"), key.alias("place"), F.pmod(key, F.lit(chunks)).alias("chunk")),
        "sizes")

    parts = rows.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    earlier = (Window.partitionBy("source").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = saved(parts.withColumn("chunk_before", F.coalesce(F.sum("chunk_size").over(earlier),
                                                              F.lit(0))), "source-chunks")
    sources = parts.groupBy("source").agg(F.sum("chunk_size").alias("source_size"))
    sources = saved(water_fill(weigh(sources), most_copies), "source-targets")

    within = (Window.partitionBy("source", "chunk").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    plan = (parts.join(sources, parts["source"].eqNullSafe(sources["source"]))
            .select(parts["source"].alias("of"), F.col("chunk").alias("part"), "chunk_before",
                    "source_size", "target", "start_weight", "end_weight"))
    placed = rows.withColumn("chunk_offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(plan, placed["source"].eqNullSafe(plan["of"])
                         & (placed["chunk"] == plan["part"]))
    placed = saved(
        placed.withColumn("before", F.col("chunk_before") + F.col("chunk_offset"))
        .withColumn("whole", F.when(F.col("source_size") > 0,
                                    F.floor(F.col("target") / F.col("source_size"))).otherwise(1))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("again", (F.col("before") + F.col("size") <= F.col("extra")).cast("long"))
        .drop("of", "part", "chunk_before", "chunk_offset"), "placed")

    closing = _closing_copies(placed, most_copies)
    mixed = placed.join(closing, placed["source"].eqNullSafe(closing["of"])
                        & (placed["size"] == closing["of_size"]), "left").drop("of", "of_size")
    chosen = Window.partitionBy("source", "size").orderBy("again", "place", "id")
    mixed = (mixed.filter("wanted is null").withColumn("closes", F.lit(0))
             .union(mixed.filter("wanted is not null").withColumn(
                 "closes", (F.row_number().over(chosen) <= F.col("wanted")).cast("int"))))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(
        F.col("whole") + F.col("again") + F.col("closes"))
    return (mixed.withColumn("copies", copies)
            .select("id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "before",
                    "start_weight", "end_weight"))


def each_copy(mixed: DataFrame) -> DataFrame:
    """One row per copy that ``mixed`` takes, with its ``turn`` and the moment it is ``due``.

    The moment is where the copy stands in all that its source supplies, carried through
    the inverse of the source's cumulative demand.
    """
    share = F.least(F.lit(1.0), (F.col("turn") * F.col("source_size") + F.col("before"))
                    / F.greatest("target", F.lit(1.0)))
    return (mixed.filter("copies > 0")
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("due", due(share, F.col("start_weight"), F.col("end_weight"))))


def with_positions(mixed: DataFrame) -> DataFrame:
    """Add ``positions``: where the copies of each row stand in the training order, from 0.

    All copies are sorted by the moment they are due, in ranges. A copy's position is its
    place in its range and the number of copies in the ranges before. Rows that are not
    taken have no positions.
    """
    mixed = saved(mixed.withColumn("row", F.monotonically_increasing_id()), "mixed")
    order = ["due", "id", "source", "size", "before", "turn", "row"]
    ordered = (each_copy(mixed).select(*order).repartitionByRange(*order)
               .sortWithinPartitions(*order))
    # The upper bits of these numbers are the range, the lower 33 the place in it.
    ordered = saved(ordered.select("row", F.monotonically_increasing_id().alias("at")),
                    "training-order")
    ordered = ordered.select("row", F.shiftright("at", 33).alias("range"),
                             F.col("at").bitwiseAND((1 << 33) - 1).alias("place"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(ordered.groupBy("range").agg(F.count("*").alias("copies")).select(
        "range", F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("start")),
        "range-starts")
    positions = (ordered.join(starts, "range").groupBy("row")
                 .agg(F.sort_array(F.collect_list(F.col("start") + F.col("place")))
                      .alias("positions")))
    none = F.array().cast("array<bigint>")
    return (mixed.join(positions, "row", "left").drop("row")
            .withColumn("positions", F.coalesce("positions", none)))


def in_training_order(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every copy that ``mixed`` takes, sorted by the moment it is due.

    Rows that repeat an id share what was taken of the id on the whole.
    """
    plan = mixed.groupBy("id").agg(
        *[F.min(c).alias(c) for c in ("copies", "before", "source_size", "target",
                                      "start_weight", "end_weight")])
    # The row travels as one column, so that its own column names can't clash with ours.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("of"))
    return (each_copy(rows.join(plan, rows["of"].eqNullSafe(plan["id"])))
            .repartitionByRange("due", F.xxhash64("of")).sortWithinPartitions("due", "of")
            .select("row.*"))
