"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has one bit per position that is set in most of the text's shingle
hashes, so similar texts differ in few bits. By the triangle inequality, two
fingerprints within d bits have distances to any third one, a pivot, that differ
by d at most. Each fingerprint's distances to a set of pivots are computed once;
a pair whose tables differ by more than d anywhere is discarded, and only the
survivors are compared bit by bit.

Pivots alone would leave every pair to look at, so pairs are sought among
fingerprints that agree in whole blocks of bits: d changed bits touch at most d
of d + 2 blocks, so every linked pair agrees in at least two of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import null_safe, saved, whole_groups
from riskframe.llm.components import connected_components

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, total) + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                           for shingle in zip(*(part[i:] for i in range(width)))], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary")
                       .alias("text"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle_words)
                             for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(bits.view(np.int64))], names=["id", "bits"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _block_masks(distance: int) -> list[int]:
    """Masks of every two of ``distance + 2`` blocks, as signed longs."""
    edges = np.linspace(0, BITS, distance + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def pivot_set(count: int) -> np.ndarray:
    """``count`` fixed pseudo-random reference fingerprints."""
    return np.array([xxhash.xxh64_intdigest(f"pivot {i}", HASH_SEED) for i in range(count)],
                    dtype=np.uint64)


def linked_to(values: np.ndarray, tables: np.ndarray, distance: int) -> np.ndarray:
    """For each of ``values`` the position of the first value it is linked with, by chains.

    ``tables`` holds each value's distances to the pivots. A value leaves the search
    once it is reached, so a dense group costs little more than its size.
    """
    first = np.arange(values.size)
    rest = np.arange(values.size)
    while rest.size:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            at = reached.pop()
            apart = np.abs(tables[rest] - tables[at]).max(axis=1)
            near = apart <= distance
            near[near] = np.bitwise_count(values[rest[near]] ^ values[at]) <= distance
            found = rest[near]
            if found.size:
                first[found] = root
                reached.extend(found)
                rest = rest[~near]
    return first


def near_pairs(bits: DataFrame, distance: int = 4, pivots: int = 16) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within ``distance`` of each other.

    Every fingerprint goes to one group for each pair of bit blocks. A group's
    links form stars, never all its pairs. Its size is bounded by the number of
    distinct fingerprints that agree in those blocks, copies not among them.
    """
    references = pivot_set(pivots)
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("bits").bitwiseAND(F.lit(mask))
                              .alias("part")) for i, mask in enumerate(_block_masks(distance))])
    rows = (bits.select("bits").distinct().select("bits", F.explode(keys).alias("key"))
            .select("key.block", "key.part", "bits").repartition("block", "part")
            .sortWithinPartitions("block", "part", "bits"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "part"]):
            block, part, value = (table.column(c).to_numpy() for c in ("block", "part", "bits"))
            value = value.view(np.uint64)
            new = np.ones(value.size, dtype=bool)
            new[1:] = (block[1:] != block[:-1]) | (part[1:] != part[:-1])
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, value.size))
            first = np.arange(value.size)
            for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
                group = value[start:start + size]
                tables = np.bitwise_count(group[:, None] ^ references).astype(np.int8)
                first[start:start + size] = start + linked_to(group, tables, distance)
            linked = np.flatnonzero(first != np.arange(value.size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[first[linked]].view(np.int64)),
                 pa.array(value[linked].view(np.int64))], names=["a", "b"])

    return rows.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, distance: int = 4, pivots: int = 16) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits at most.

    Returns per row ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in its group. Null and empty texts have fingerprint zero and are
    linked like any other. Null ids never name a group that has another id. Repeated
    rows give repeated results. Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = prints.groupBy("bits").agg(F.min("id").alias("least"))
    roots = connected_components(near_pairs(prints, distance, pivots))
    labelled = saved(least.join(roots, least["bits"] == roots["node"], "left")
                     .select("bits", "least", F.coalesce("root", "bits").alias("root")),
                     "fingerprint-roots")
    names = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = saved(labelled.join(names, "root").select("bits", "component_id"),
                   "fingerprint-groups")
    return (prints.join(groups, "bits")
            .select("id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, distance: int = 4, pivots: int = 16) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are versions of one document and stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, distance, pivots)
    kept = (groups.filter(F.col("id").eqNullSafe(F.col("component_id")))
            .select(F.col("id").alias("_keep_id")))
    return docs.join(kept, null_safe(docs, kept, {id_col: "_keep_id"}), "left_semi")
