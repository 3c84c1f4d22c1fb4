"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by a plane between two of
them. All trees are searched through one priority queue, which opens the leaves whose
planes the query lies closest to, whatever tree they are in. The vectors in the opened
leaves are then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved

ROWS_AT_ONCE = 1024


@dataclass
class Forest:
    """Trees in one table of nodes. ``children`` below zero are leaves: -1 - leaf number."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) > self.offsets[node]
                at[inner] = self.children[node, side.astype(int)]
            found[:, tree] = -1 - at
        return found

    def search(self, vector: np.ndarray, candidates: int) -> list[int]:
        """Leaves to open for a query until they hold ``candidates`` sampled vectors."""
        margins = self.planes @ vector - self.offsets
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        opened, held = [], 0
        while queue and held < candidates:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                side = int(margins[node] > 0)
                across = cost + margins[node] ** 2
                heapq.heappush(queue, (across, self.children[node, 1 - side]))
                node = self.children[node, side]
            opened.append(int(-1 - node))
            held += self.leaf_sizes[-1 - node]
        return opened


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 11) -> Forest:
    """Split ``sample`` (rows of unit length) by planes midway between random pairs of rows."""
    random = np.random.default_rng(seed)
    planes, offsets, children, leaf_sizes = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if rows.size > leaf_size:
            for _ in range(5):
                one, other = sample[random.choice(rows, 2, replace=False)]
                plane = one - other
                if norm := np.linalg.norm(plane):
                    heights = sample[rows] @ (plane / norm)
                    middle = np.median(heights)
                    above = heights > middle
                    if above.any():
                        node = len(planes)
                        planes.append(plane / norm)
                        offsets.append(middle)
                        children.append([0, 0])
                        children[node] = [grow(rows[~above]), grow(rows[above])]
                        return node
        leaf_sizes.append(rows.size)
        return -len(leaf_sizes)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(planes, dtype=np.float64).reshape(-1, width), np.array(offsets),
                  np.array(children, dtype=np.int64).reshape(-1, 2), roots, np.array(leaf_sizes))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return numbers.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def nearest(vectors: DataFrame, queries: Column, neighbours: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", trees: int = 8, leaf_size: int = 128,
            sample_rows: int = 20000, candidates: int = 16000,
            group_rows: int = 50000) -> DataFrame:
    """The ``neighbours`` rows of largest cosine for every row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, in double precision on the
    vectors as given; ties go to the smaller id. A query is not its own neighbour. Vectors that
    are null, zero or hold a null or non-finite number take no part; all others must have one
    length, or the call fails. An empty table gives an empty result. A row without id takes no part. Of rows that repeat an id and vector, one counts.

    The trees are grown from ``sample_rows`` vectors drawn by hash, which bounds them; every
    vector is then filed in them. A query opens leaves until they hold ``candidates`` sampled
    vectors; where vectors don't cluster, good answers take about half of the sample. Equal
    vectors are compared once: of each, the ``neighbours`` + 1 smallest ids are enough for any
    answer.

    Leaves grow with the table, and so do the queries that open one. Both are dealt to groups of
    about ``group_rows`` rows, and each group of a leaf's vectors meets each group of its queries
    in a task of its own, so a task's memory doesn't depend on the size of the table.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = saved(rows.filter(F.col("id").isNotNull() & _usable(F.col("vector"))), "vectors")
    wanted = neighbours + 1
    length = F.size("vector")
    usable, asking_rows, shortest, longest = rows.agg(
        F.count("*"), F.count_if("asks"), F.min(length), F.max(length)).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} numbers, but must have one length")

    copies = Window.partitionBy("vector").orderBy("id")
    named = saved(rows.select("id", "vector").distinct()
                  .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= wanted)
                  .withColumn("same", F.min("id").over(Window.partitionBy("vector"))), "copies")
    distinct = named.filter("copy = 1").select("id", "vector")
    asked = saved(rows.filter("asks").groupBy("vector").agg(F.min("id").alias("query")), "queries")

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    if not sample.num_rows:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id",
                           F.lit(0.0).alias("score")).limit(0)
    forest = vectors.sparkSession.sparkContext.broadcast(
        grow_forest(_unit(_matrix(sample.column("vector").combine_chunks())), trees, leaf_size))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                leaves = forest.value.leaves(_unit(_matrix(part.column("vector"))))
                taken = pa.array(np.repeat(np.arange(part.num_rows), leaves.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves.ravel()),
                     *(part.column(c).take(taken) for c in ("id", "vector"))],
                    names=["leaf", "id", "vector"])

    def open_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                opened = [forest.value.search(vector, candidates)
                          for vector in _unit(_matrix(part.column("vector")))]
                taken = pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in opened]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(opened).astype(np.int64)),
                     *(part.column(c).take(taken) for c in ("query", "vector"))],
                    names=["leaf", "query", "vector"])

    id_type, vector_type = (rows.schema[c].dataType.simpleString() for c in ("id", "vector"))

    def compare(asking: pa.Table, filed: pa.Table) -> pa.Table:
        """The best of some rows of a leaf for each of some queries that opened it."""
        out: list[tuple] = []
        if asking.num_rows and filed.num_rows:
            ids = filed.column("id").to_numpy()
            theirs = _matrix(filed.column("vector").combine_chunks())
            units = _unit(theirs)
            lengths = np.sqrt(np.einsum("ij,ij->i", theirs, theirs))
            keep = min(wanted, len(ids))
            for query, vector in zip(asking.column("query").to_pylist(),
                                     _matrix(asking.column("vector").combine_chunks())):
                length = np.sqrt(np.einsum("i,i->", vector, vector))
                rough = units @ (vector / length)
                # Rounding may swap rows that are this close, so they are all looked at.
                near = np.flatnonzero(rough >= np.partition(rough, -keep)[-keep] - 1e-12)
                exact = np.einsum("ij,j->i", theirs[near], vector) / (lengths[near] * length)
                best = np.lexsort((ids[near], -exact))[:keep]
                out += zip([query] * keep, ids[near][best].tolist(), exact[best].tolist())
        columns = list(zip(*out)) or [[], [], []]
        kind = asking.schema.field("query").type if asking.num_columns else pa.int64()
        return pa.table([pa.array(columns[0], kind), pa.array(columns[1], kind),
                         pa.array(columns[2], pa.float64())], names=["query", "same", "score"])

    # A leaf holds about the same share of the table as of the sample; any query may open it.
    largest = int(forest.value.leaf_sizes.max())
    part_count = 1 + usable * largest // (sample.num_rows * group_rows)
    crowd_count = 1 + asking_rows // group_rows

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    filed = (distinct.mapInArrow(file, f"leaf long, id {id_type}, vector {vector_type}")
             .select("*", dealt("id", part_count).alias("part"), each(crowd_count).alias("crowd")))
    asking = (asked.mapInArrow(open_leaves, f"leaf long, query {id_type}, vector {vector_type}")
              .select("*", each(part_count).alias("part"), dealt("query", crowd_count).alias("crowd")))
    group = ["leaf", "part", "crowd"]
    found = (asking.groupBy(group).cogroup(filed.groupBy(group))
             .applyInArrow(compare, f"query {id_type}, same {id_type}, score double")
             .groupBy("query", "same").agg(F.max("score").alias("score")))

    best_first = [F.col("score").desc(), F.col("id")]
    answers = (found.join(named.select("same", "id"), "same")
               .withColumn("place", F.row_number().over(Window.partitionBy("query")
                                                        .orderBy(*best_first)))
               .filter(F.col("place") <= wanted).groupBy("query")
               .agg(F.collect_list(F.struct("id", "score")).alias("found"))
               .join(asked, "query").select("vector", "found"))
    own = Window.partitionBy("query_id").orderBy(*best_first)
    return (rows.filter("asks").select(F.col("id").alias("query_id"), "vector").distinct()
            .join(saved(answers, "answers"), "vector")
            .select("query_id", F.explode("found").alias("hit")).select("query_id", "hit.*")
            .filter("id != query_id").withColumn("rank", F.row_number().over(own))
            .filter(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score"))
