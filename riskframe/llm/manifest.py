"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of a tree per group, the groups' roots those of a tree above. A row's
proof is the digests beside its way to the root. Walking up level by level would join
once per level, so pointers jump: a node that knows the digests on its way to an ancestor
appends what that ancestor knows, which doubles the distance with every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.operators.ranking import ordered_position

# Node ids are the position of a node's first leaf and its depth, in the lower bits.
NODE_ID = "shiftleft({}, 7) + {}"
JOINED = "aggregate({}, cast('' as binary), (all, one) -> concat(all, one.digest))"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) over values that each carry their length, so that no two rows look alike.

    A null value is ``-``, any other its UTF-8 byte count, a colon and the value.
    """
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def hex_digest(digests: Column) -> Column:
    """SHA-256 (hex) of binary digests that are written one after another as hex text."""
    return F.sha2(F.lower(F.hex(digests)).cast("binary"), 256)


def folded(leaf: str, path: str) -> Column:
    """Digest (hex) reached from ``leaf`` (hex) over ``path``, a proof's sibling segments."""
    return F.expr(f"aggregate({path}, {leaf}, (node, beside) -> sha2(cast(concat("
                  "lower(hex(beside.left)), node, lower(hex(beside.right))) as binary), 256))")


def _levels(fan_out: int) -> str:
    """SQL for the levels above ``width`` neighbouring nodes."""
    powers = ", ".join(f"{fan_out ** k}L" for k in range(64) if fan_out ** k < 1 << 63)
    return f"size(filter(array({powers}), power -> power < width))"


def _grow(nodes: DataFrame, levels: int, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of ``fan_out`` nodes of a tree into their parents until one node is left.

    Returns the edges of all levels, each with the digests left and right of the child
    in its run, and the last node of every tree.
    """
    edges, tops = [], nodes.filter("width = 1")
    row_type = nodes.schema["row"].dataType.simpleString()
    for _ in range(levels):
        runs = saved(nodes.filter("width > 1")
                     .groupBy("tree", "width", "depth", F.expr(f"pos div {fan_out}").alias("pos"))
                     .agg(F.expr("sort_array(collect_list(struct(pos, first, digest, row)))")
                          .alias("children")), "manifest-runs")
        edges.append(
            runs.selectExpr("depth", f"{NODE_ID.format('children[0].first', 'depth - 1')} as up",
                            "children", "posexplode(children) as (at, child)")
            .selectExpr(f"{NODE_ID.format('child.first', 'depth')} as id", "depth", "up",
                        f"array(struct({JOINED.format('slice(children, 1, at)')} as left, "
                        f"{JOINED.format('slice(children, at + 2, size(children))')} as right)) "
                        "as path", "child.row"))
        nodes = runs.selectExpr(
            "tree", "pos", f"ceil(width / {fan_out}) as width", "depth - 1 as depth",
            "children[0].first as first",
            f"unhex(sha2(cast(lower(hex({JOINED.format('children')})) as binary), 256)) as digest",
            f"cast(null as {row_type}) as row")
        tops = tops.union(nodes.filter("width = 1"))
    return edges, tops


def _jump(edges: DataFrame, height: int) -> DataFrame:
    """Paths of all leaves to the root, from the edges of the tree.

    After round k every pointer ends at a depth that 2^k divides, so only nodes at such
    depths are needed from then on: the table that leaves are joined with shrinks quickly,
    and it has few rows when few keys are left.
    """
    leaves = edges.filter("row is not null").select("up", "path", "row")
    nodes = saved(edges.filter("row is null").drop("row"), "manifest-pointers")
    step = 1
    while step < height:
        halfway = (nodes.filter(F.col("depth") % (2 * step) == step)
                   .select(F.col("id").alias("at"), F.col("up").alias("next"),
                           F.col("path").alias("rest")))
        jump = [F.coalesce("next", "up").alias("up"),
                F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
                .alias("path")]
        leaves = leaves.join(halfway, F.col("up") == F.col("at"), "left").select(*jump, "row")
        further = nodes.filter(F.col("depth") % (2 * step) == 0)
        nodes = saved(further.join(halfway, F.col("up") == F.col("at")).select("id", "depth", *jump),
                      "manifest-pointers")
        step *= 2
    return leaves.select("row", "path")


def prove_rows(docs: DataFrame, columns: list[str], id_col: str = "doc_id",
               group_col: str = "source", fan_out: int = 3,
               carry: dict[str, Column] | None = None) -> DataFrame:
    """Digest of every row over ``columns``, and its proof up to the root of all rows.

    Within a group, leaves ascend by id; groups ascend by name; nulls come first in both.
    Every ``fan_out`` neighbours become one node, the last run of a level may be shorter.
    Returns per row ``id``, the ``carry`` columns, ``leaf``, ``subroot`` (of its group),
    ``root`` (all hex) and ``path``: per level the digests ``left`` and ``right`` of it, in
    binary. ``folded`` checks a leaf against the root.

    Null values are told apart from empty ones. Rows that repeat are leaves of their own;
    rows that repeat only the id are ordered by digest. An empty table gives an empty result.
    A group with a third of all rows is spread over many tasks like any other rows.
    """
    carried = {name: column.alias(name) for name, column in (carry or {}).items()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("group"),
                       row_digest([F.col(c) for c in columns]).alias("leaf"), *carried.values())
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf", *carried)]
    ranked = saved(ordered_position(rows, [], order, "first"), "manifest-leaves")
    groups = saved(ranked.groupBy("group").agg(F.min("first").alias("tree"),
                                               F.count("*").alias("width")), "manifest-groups")
    levels = _levels(fan_out)
    number, widest = groups.agg(F.count("*"), F.max(F.expr(levels))).first()
    above = next(k for k in range(64) if fan_out ** k >= number)

    groups = groups.withColumnRenamed("group", "of")
    row = F.struct("id", "leaf", *carried, F.expr(levels).alias("levels"))
    leaves = (ranked.join(groups, F.col("group").eqNullSafe(F.col("of")))
              .select("tree", (F.col("first") - F.col("tree")).alias("pos"), "width",
                      (F.expr(levels) + above).alias("depth"), "first",
                      F.unhex("leaf").alias("digest"), row.alias("row")))
    edges, subroots = _grow(leaves, widest or 0, fan_out)
    subroots = ordered_position(subroots, [], [F.col("first")], "place").select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("pos"),
        F.lit(number).cast("long").alias("width"), "depth", "first", "digest", "row")
    upper, top = _grow(subroots, above, fan_out)

    top = top.select(F.lower(F.hex("digest")).alias("root"), "row").first()
    if edges or upper:
        edges = [*edges, *upper]
        every = edges[0]
        for level in edges[1:]:
            every = every.union(level)
        proofs = _jump(every, (widest or 0) + above)
    else:
        # At most one row, which is the root itself.
        proofs = leaves.select("row", F.expr("cast(array() as array<struct<left: binary, "
                                             "right: binary>>)").alias("path"))
    return proofs.select(
        "row.id", *[f"row.{name}" for name in carried], "row.leaf",
        folded("row.leaf", "slice(path, 1, row.levels)").alias("subroot"),
        F.lit(top and top["root"]).cast("string").alias("root"), "path")


def proof_digest(path: str = "path") -> Column:
    """SHA-256 (hex) over all digests of a proof, level by level, left to right."""
    return hex_digest(F.expr(f"aggregate({path}, cast('' as binary), (all, beside) -> "
                             "concat(all, beside.left, beside.right))"))
