"""Ranked search for items of text, by groups of documents that match the same terms.

For every item, each document gets a mask with one bit per term of the item that it
holds. Documents with equal masks form a group, and no score in a group can exceed the sum
of its terms' largest gains. Groups are scored by that sum, highest first, until the next
one cannot reach the lowest place any more. All other documents are never scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
LAST_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, with A-Z lower-cased."""
    return (text or "").encode().translate(FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str,
                text_col: str) -> DataFrame:
    """Per row ``id``, ``length`` in terms, and the ``terms`` of the vocabulary with ``counts``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, known, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                lengths.append(len(found))
                held = Counter(filter(None, map(vocabulary.get, found)))
                known.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()),
                 pa.array(known, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "length", "terms", "counts"])

    return rows.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


class Postings:
    """Documents and gains of every term in one batch of counted documents."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, words: int):
        self.size = batch.num_rows
        found = batch.column("terms").flatten().to_numpy()
        count = batch.column("counts").flatten().to_numpy()
        held = np.diff(batch.column("terms").offsets.to_numpy())
        length = batch.column("length").to_numpy()
        norm = np.repeat(100 - 50 + 50 * length * documents // max(words, 1), held)
        gain = weights[found] * (1_000_000_000 * count // (1000 * count + 20 * norm))
        order = np.argsort(found, kind="stable")
        self.docs, self.gains = np.repeat(np.arange(self.size), held)[order], gain[order]
        self.starts = np.searchsorted(found[order], np.arange(weights.size + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.gains[part]

    def groups(self, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Group of every document by the mask of ``wanted`` terms, and each group's bound."""
        group, bound = np.zeros(self.size, dtype=np.int64), np.zeros(1, dtype=np.int64)
        for first in range(0, len(wanted), 64):
            mask, best = np.zeros(self.size, dtype=np.uint64), []
            for bit, term in enumerate(wanted[first:first + 64]):
                docs, gains = self.of(term)
                mask[docs] |= np.uint64(1 << bit)
                best.append(gains.max(initial=0))
            masks, part = np.unique(mask, return_inverse=True)
            bits = masks[:, None] >> np.arange(len(best), dtype=np.uint64) & np.uint64(1)
            pairs, group = np.unique(group * masks.size + part, return_inverse=True)
            bound = (bound[pairs // masks.size]
                     + (bits.astype(np.int64) @ np.array(best))[pairs % masks.size])
        return group, bound

    def scores(self, docs: np.ndarray, wanted: list[int]) -> np.ndarray:
        total = np.zeros(docs.size, dtype=np.int64)
        for term in wanted:
            holding, gains = self.of(term)
            if holding.size:
                at = np.minimum(np.searchsorted(holding, docs), holding.size - 1)
                total += np.where(holding[at] == docs, gains[at], 0)
        return total


def improve(best: np.ndarray, postings: Postings, ids: np.ndarray, wanted: list[int],
            top: int) -> np.ndarray:
    """The ``top`` highest of ``best`` and a batch, as rows of negative score and id."""
    group, bound = postings.groups(wanted)
    order = np.argsort(-bound, kind="stable")
    sizes = np.cumsum(np.bincount(group, minlength=bound.size)[order])
    place = np.empty_like(order)
    place[order] = np.arange(order.size)
    place, done = place[group], 0
    while done < order.size and bound[order[done]] >= (-best[-1, 0] if len(best) == top else 1):
        # Each step scores about as many documents as all before it.
        seen = sizes[done - 1] if done else 0
        until = min(int(np.searchsorted(sizes, max(top, 2 * seen))) + 1, order.size)
        docs = np.flatnonzero((place >= done) & (place < until))
        scores = postings.scores(docs, wanted)
        found = np.column_stack([-scores, ids[docs]])[scores > 0]
        best = np.concatenate([best, found])
        best = best[np.lexsort((best[:, 1], best[:, 0]))][:top]
        done = until
    return best


def _search_block(docs: DataFrame, wanted: dict, item_type: str, id_col: str, text_col: str,
                  top: int) -> DataFrame:
    # Number 0 is no term, so that unknown terms are easy to leave out.
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    items = [(item, [vocabulary[term] for term in sorted(found)]) for item, found in wanted.items()]
    counted = saved(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    documents, words = counted.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, holding in held.collect():
        weights[term] = term_weight(documents, holding)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), dtype=np.int64) for _ in items]
        for batch in batches:
            postings = Postings(batch, weights, documents, words or 0)
            ids = batch.column("id").fill_null(LAST_ID).to_numpy()
            for at, (_, numbers) in enumerate(items):
                best[at] = improve(best[at], postings, ids, numbers, top)
        for (item, _), rows in zip(items, best):
            found = pa.array(rows[:, 1], mask=rows[:, 1] == LAST_ID)
            yield pa.RecordBatch.from_pydict(
                {"item": pa.array([item] * len(rows), item_arrow), "id": found, "score": -rows[:, 0]})

    item_arrow = pa.int64() if item_type == "bigint" else pa.string()
    return counted.mapInArrow(find, f"item {item_type}, id long, score long")


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", top: int = 50,
           block_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` documents for every item: ``item``, ``rank`` from 1, ``id`` and ``score``.

    A document gains for each term of the item, more for rare terms and for repeated ones,
    and less the longer it is. Only scores above 0 count; equal scores are ordered by id, a
    null id last. Ids are integers.

    Null and empty texts match nothing. Rows that repeat an item's id are one item with the
    terms of all of them. Repeated documents each take a place. Without items or documents
    the result is empty. Other columns are not read.

    Items are searched in blocks of about ``block_bytes`` of text, so that what is sent to
    the executors stays bounded; each block reads the documents once. Every task returns
    ``top`` documents per item at most.
    """
    numeric = items.schema[item_col].dataType.typeName() in ("byte", "short", "integer", "long")
    item_type = "bigint" if numeric else "string"
    queries = saved(items.select(F.col(item_col).cast(item_type).alias("item"),
                                 F.col(item_text_col).cast("string").alias("text")), "items")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, id long, score long")
    for block in range(blocks):
        wanted: dict = {}
        here: Column = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        for item, text in queries.filter(here).toLocalIterator():
            wanted.setdefault(item, set()).update(terms(text))
        if any(wanted.values()):
            found = found.union(_search_block(docs, wanted, item_type, id_col, text_col, top))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item", "rank", "id", "score"))
