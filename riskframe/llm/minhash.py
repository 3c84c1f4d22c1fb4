"""Near-duplicate documents by MinHash: banded minima, signatures, exact checks, components.

A document is the set of its word shingles. Each of many universal hash functions keeps its
minimum over the set; two sets agree in a minimum as often as they are similar. Documents
that agree in a whole band of minima meet in a bucket.

A bucket's smallest id is its pivot, and all documents of a pivot's buckets form its
circle, so every pair of a bucket shares a circle. Pairs are never listed. First each
circle is compared with its pivot, which links nearly all copies. Then only the documents
that belong to no pivot's component are compared with the rest of their circles, in blocks.
Signatures of one bit per minimum decide which sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.llm.components import connected_components

MINIMA = 256
MISSED = 1e-4
SHINGLES_AT_ONCE = 1024
HALF = np.uint64(32)
# Odd multipliers and offsets of the universal hash functions x -> (a x + b) mod 2^64 >> 32.
DRAWN = np.array([xxhash.xxh64_intdigest(f"function {i}") for i in range(2 * MINIMA)], np.uint64)
FACTORS, OFFSETS = DRAWN[:MINIMA, None] | np.uint64(1), DRAWN[MINIMA:, None]


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], dtype=np.uint64)
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1 if words else 0, dtype=np.uint64)
    for at in range(width):
        shingles = shingles * FACTORS[0] + hashes[at:at + shingles.size]
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set that isn't empty."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, shingles.size, SHINGLES_AT_ONCE):
        values = FACTORS * (shingles[start:start + SHINGLES_AT_ONCE] >> HALF)
        values += OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least >> HALF


def band_rows(percent: int) -> int:
    """Most minima per band that still lose fewer than one in 10,000 pairs at the limit."""
    rows = range(1, MINIMA + 1)
    return max([r for r in rows if (1 - (percent / 100) ** r) ** (MINIMA // r) < MISSED] or [1])


def least_agreement(percent: int) -> int:
    """Signature bits in which a linked pair agrees, but for five standard deviations."""
    share = (1 + percent / 100) / 2
    return int(MINIMA * share - 5 * (MINIMA * share * (1 - share)) ** 0.5)


def _prints(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Size, digest, signature and band keys of every document's shingle set."""
    rows = band_rows(percent)
    bands = MINIMA // rows
    mix = DRAWN[:bands * rows].reshape(bands, rows) | np.uint64(1)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, keys = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                least = minima(shingles)
                sizes.append(shingles.size)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(np.packbits(least.astype(np.uint8) & 1).tobytes())
                banded = (least[:bands * rows].reshape(bands, rows) * mix).sum(axis=1)
                keys.append((banded * FACTORS[:bands, 0] + OFFSETS[:bands, 0]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "text_key", "size", "digest", "signature", "bands"])

    return docs.mapInArrow(compute, "id long, text_key long, size long, digest binary, "
                                    "signature binary, bands array<long>")


class Asking:
    """Documents of one block that others are compared with."""

    def __init__(self, percent: int, shingle_words: int):
        self.percent, self.shingle_words = percent, shingle_words
        self.enough = least_agreement(percent)
        self.ids, self.sets, self.signatures = [], [], []
        self.group: list[int] = []

    def add(self, doc_id: int, signature: bytes, text: bytes) -> None:
        self.group.append(len(self.ids))
        self.ids.append(doc_id)
        self.sets.append(shingle_set(text, self.shingle_words))
        self.signatures.append(np.frombuffer(signature, dtype=np.uint64))

    def close(self) -> None:
        self.bits = np.array(self.signatures)
        self.sizes = np.array([s.size for s in self.sets])
        every = np.concatenate(self.sets)
        order = np.argsort(every, kind="stable")
        self.every, self.owner = every[order], np.repeat(np.arange(len(self.sets)),
                                                         self.sizes)[order]
        self.sets, self.signatures = [], []

    def links(self, doc_id: int, signature: bytes, text: bytes) -> Iterator[tuple[int, int]]:
        """Links that join the document with all that it is similar to, each group once."""
        apart = np.bitwise_count(self.bits ^ np.frombuffer(signature, dtype=np.uint64)).sum(axis=1)
        if not (apart <= MINIMA - self.enough).any():
            return
        shingles = shingle_set(text, self.shingle_words)
        first = np.searchsorted(self.every, shingles)
        counts = np.searchsorted(self.every, shingles, side="right") - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.owner[at], minlength=self.sizes.size)
        union = self.sizes + shingles.size - common
        joined = set()
        for found in np.flatnonzero(100 * common >= self.percent * union):
            if self.ids[found] != doc_id and self.group[found] not in joined:
                joined.add(self.group[found])
                yield doc_id, self.ids[found]
        if len(joined) > 1:
            least = min(joined)
            self.group = [least if group in joined else group for group in self.group]


def _compare(asking: DataFrame, members: DataFrame, texts: DataFrame, percent: int,
             shingle_words: int) -> DataFrame:
    """Links between the documents asking and the members of the same block and part.

    A task holds the documents that ask, a bounded number, while members pass one by one.
    """
    block = ["pivot", "chunk", "part"]
    rows = (asking.select(*block, "node", F.lit(0).alias("turn"))
            .union(members.select(*block, "node", F.lit(1).alias("turn"))))
    rows = (rows.join(texts, F.col("node") == F.col("id")).drop("id").repartition(*block)
            .sortWithinPartitions(*block, "turn"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asked, is_open = None, None, False
        for batch in batches:
            found = []
            keys = zip(*(batch.column(c).to_pylist() for c in (*block, "turn", "node")))
            for (*key, turn, node), signature, text in zip(keys, batch.column("signature"),
                                                           batch.column("text")):
                if key != now:
                    now, asked, is_open = key, Asking(percent, shingle_words), True
                if turn == 0:
                    asked.add(node, signature.as_py(), text.as_py())
                    continue
                if is_open:
                    asked.close()
                    is_open = False
                found.extend(asked.links(node, signature.as_py(), text.as_py()))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             names=["a", "b"])

    return saved(rows.mapInArrow(compare, "a long, b long"), "minhash-links")


def _circles(prints: DataFrame) -> DataFrame:
    """``pivot`` and ``node`` of all that share a bucket with a smaller id, its pivot."""
    sets = (prints.filter("size > 0 and id is not null").groupBy("digest")
            .agg(F.min(F.struct("id", "bands")).alias("one")))
    rows = saved(sets.select(F.col("one.id").alias("node"), "one.bands"), "minhash-sets")
    rows = rows.select("node", F.explode("bands").alias("band"))
    pivots = (rows.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .filter("pivot < last").select("band", "pivot"))
    return saved(rows.join(pivots, "band").filter("pivot < node").select("pivot", "node")
                 .distinct(), "minhash-circles")


def _with_pivots(circles: DataFrame, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """Every pivot asks all of its circle, in parts of about ``part_rows`` documents."""
    sizes = saved(circles.groupBy("pivot").agg(
        F.ceil(F.count("*") / part_rows).alias("parts")), "minhash-sizes")
    asking = sizes.selectExpr("pivot", "0 as chunk", "explode(sequence(0, parts - 1)) as part",
                              "pivot as node")
    members = circles.join(sizes, "pivot").selectExpr(
        "pivot", "0 as chunk", "pmod(xxhash64(node), parts) as part", "node")
    return asking, members


def _with_strangers(circles: DataFrame, groups: DataFrame, part_rows: int,
                    held_rows: int) -> tuple[DataFrame, DataFrame]:
    """Members outside their pivot's component ask the rest of the circle, in blocks."""
    whole = circles.union(circles.select("pivot", F.col("pivot").alias("node")).distinct())
    whole = saved(whole.join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"),
                             "left").select("pivot", "node", F.coalesce("root", "node")
                                            .alias("root")), "minhash-circles")
    # A circle of two was decided by its pivot.
    homes = (whole.groupBy("pivot").agg(F.max(F.expr("if(node = pivot, root, null)")).alias("home"),
                                        F.min("root").alias("least"), F.max("root").alias("most"),
                                        F.count("*").alias("rows"))
             .filter("least < most and rows > 2").select("pivot", "home"))
    mixed = saved(whole.filter("node != pivot").join(homes, "pivot")
                  .selectExpr("pivot", "node", "root != home as stranger"), "minhash-strangers")
    sizes = saved(mixed.groupBy("pivot").agg(
        F.ceil(F.count("*") / part_rows).alias("parts"),
        F.ceil(F.count_if("stranger") / held_rows).alias("chunks")), "minhash-sizes")
    mixed = mixed.join(sizes, "pivot")
    asking = mixed.filter("stranger").selectExpr(
        "pivot", "pmod(xxhash64(node, 1), chunks) as chunk",
        "explode(sequence(0, parts - 1)) as part", "node")
    members = mixed.selectExpr("pivot", "explode(sequence(0, chunks - 1)) as chunk",
                               "pmod(xxhash64(node), parts) as part", "node")
    return asking, members


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80, part_rows: int = 1000,
                    held_rows: int = 128) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` similarity (Jaccard).

    Returns per row ``id``, ``n_shingles``, ``component_id`` (the smallest id in its group)
    and ``kept`` (whether that is its own). Ids are integers.

    Null and empty texts, and those without words, are linked with nothing. Rows that repeat
    an id are versions of one document, whose group is that of any of them. Rows without an
    id form no group and are kept. An empty table gives an empty result. Other columns are
    not read.

    A pair at the limit is overlooked once in 10,000 times at most, and more similar ones far
    more rarely. Documents that resemble many others without being linked to them are what
    costs time: they are compared with their whole circles, ``held_rows`` at once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("text_key"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    prints = saved(_prints(rows, shingle_words, percent), "minhash-prints")
    circles = _circles(prints)
    wanted = circles.select("node").union(circles.select("pivot")).distinct()
    wanted = (prints.join(wanted, F.col("id") == F.col("node"), "left_semi")
              .select("id", "text_key", "signature").dropDuplicates(["id", "text_key"]))
    texts = saved(rows.join(wanted, ["id", "text_key"]).select("id", "signature", "text"),
                  "minhash-texts")

    firsts = prints.filter("size > 0").groupBy("digest").agg(F.min("id").alias("first"),
                                                             F.max("id").alias("last"))
    copies = (prints.join(firsts.filter("first < last"), "digest").filter("id != first")
              .select("id", "first"))
    links = _compare(*_with_pivots(circles, part_rows), texts, percent, shingle_words)
    groups = saved(connected_components(copies.union(links)), "minhash-groups")
    links = _compare(*_with_strangers(circles, groups, part_rows, held_rows), texts, percent,
                     shingle_words)
    groups = connected_components(groups.union(links))
    component = F.coalesce("root", "id")
    return (prints.join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))
