"""Quality scores of documents from a factorisation machine.

A text is described by its hashed words, statistics of its structure and metadata. The
machine adds a weight per feature and, for every pair of features, the product of their
short factor vectors. Half of (sum of factors)² - (sum of squared factors) gives all
pairs at once, so a score takes time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 12
BASE = np.uint64(0x100000001B3)
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
UPPER = np.arange(256) - ord("A") < 26
UPPER &= np.arange(256) >= ord("A")
LOWER = (np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z"))
DIGIT = (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9"))
STOP = np.isin(np.arange(256), list(b".,;:?'-"))
SYMBOL = (np.arange(256) > 32) & (np.arange(256) < 127) & ~(UPPER | LOWER | DIGIT | STOP)
STATISTICS = 10
POWERS = np.cumprod(np.full(BYTES_AT_ONCE, BASE))


def word_counts(text: bytes) -> np.ndarray:
    """Occurrences of each hash bucket of the text's words, lower-cased.

    A word's hash is the polynomial of its bytes, taken over the whole text in one go;
    texts are read in parts of ``BYTES_AT_ONCE`` that end at white space. Only a longer word
    falls in several.
    """
    counts, at = np.zeros(WORD_BUCKETS), 0
    while at < len(text):
        part = np.frombuffer(text[at:at + BYTES_AT_ONCE].lower(), dtype=np.uint8)
        if at + len(part) < len(text) and (gaps := np.flatnonzero(SPACE[part])).size:
            part = part[:gaps[-1] + 1]
        at += len(part)
        inside = np.concatenate(([False], ~SPACE[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not starts.size:
            continue
        # Powers fall towards a word's end, so equal words have equal sums wherever they stand.
        lengths = ends - starts
        at_word = np.repeat(np.arange(starts.size), lengths)
        letters = np.flatnonzero(inside[1:-1])
        back = ends[at_word] - letters - 1
        hashes = np.add.reduceat(part[letters] * POWERS[back], np.cumsum(lengths) - lengths)
        counts += np.bincount((hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS,
                              minlength=WORD_BUCKETS)
    return counts


def features(text: bytes | None, metadata: Iterable[float | None]) -> np.ndarray:
    """Hashed words at length one, then structure statistics and metadata of like size."""
    text = text or b""
    counts = word_counts(text)
    words, size = max(counts.sum(), 1.0), max(len(text), 1)
    letters = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = [letters[kind].sum() / size for kind in (UPPER, DIGIT, SYMBOL, STOP, SPACE)]
    statistics = [1.0, np.log1p(len(text)) / 10, min(size / words / 20, 2.0), counts.max() / words,
                  np.count_nonzero(counts) / words, *share]
    extra = [0.0 if value is None else np.log1p(abs(value)) / 10 for value in metadata]
    return np.concatenate((np.sqrt(counts / words), statistics, extra)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights per feature (``linear``) and factor vectors for their interactions."""

    linear: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        sums = rows @ self.factors
        squares = (rows * rows) @ (self.factors * self.factors).sum(axis=1)
        return rows @ self.linear + ((sums * sums).sum(axis=1) - squares) / 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows).astype(np.float64), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, rank: int = 8, passes: int = 30, batch: int = 256,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; both classes weigh the same."""
    random = np.random.default_rng(seed)
    machine = FactorisationMachine(np.zeros(rows.shape[1], np.float32),
                                   random.normal(0, 0.02, (rows.shape[1], rank)).astype(np.float32))
    share = np.clip(labels.mean() if labels.size else 0.5, 1e-3, 1 - 1e-3)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    parameters = (machine.linear, machine.factors)
    means, spreads = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(passes):
        order = random.permutation(labels.size)
        for at in range(0, labels.size, batch):
            x, y, w = (values[order[at:at + batch]] for values in (rows, labels, weights))
            error = ((machine.score(x) - y) * w / len(y)).astype(np.float32)
            pull = (x * x).T @ error
            slopes = (x.T @ error + decay * machine.linear,
                      (x * error[:, None]).T @ (x @ machine.factors)
                      - pull[:, None] * machine.factors + decay * machine.factors)
            step += 1
            for p, slope, mean, spread in zip(parameters, slopes, means, spreads):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope * slope - spread)
                size = np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8
                p -= rate * mean / (1 - 0.9 ** step) / size
    return machine


def _inputs(text_col: str, metadata: Iterable[str]) -> tuple[Column, Column]:
    return (F.col(text_col).cast("string").cast("binary"),
            F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>"))


def _feature_rows(texts: pa.Array, numbers: pa.Array) -> np.ndarray:
    return np.stack([features(text.as_py(), extra.as_py()) for text, extra in zip(texts, numbers)])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", metadata: Iterable[str] = ("n_chars",),
          most_rows: int = 6000) -> FactorisationMachine:
    """Fit a machine on labelled documents.

    At most ``most_rows`` labels are used, drawn by a hash of their id; they bound what
    the driver holds. Rows without id or label are left out. Without any label, every
    score is one half.
    """
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(most_rows))
    text, numbers = _inputs(text_col, metadata)
    inputs = docs.select(F.col(id_col).alias("id"), text.alias("text"), numbers.alias("metadata"))
    id_type = inputs.schema["id"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = _feature_rows(part.column("text"), part.column("metadata"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"),
                     pa.array([row.tobytes() for row in rows.astype(np.float16)], pa.binary())],
                    names=["id", "label", "features"])

    # The drawn labels are few by construction, so sending them to every task is cheap.
    found = (inputs.join(F.broadcast(drawn), "id")
             .mapInArrow(describe, f"id {id_type}, label int, features binary").toArrow())
    found = found.sort_by([("id", "ascending"), ("label", "ascending")])
    width = WORD_BUCKETS + STATISTICS + len(list(metadata))
    rows = np.frombuffer(b"".join(found.column("features").to_pylist()), dtype=np.float16)
    return fit(rows.reshape(-1, width).astype(np.float32), found.column("label").to_numpy())


def quality_score(machine: FactorisationMachine, spark: SparkSession, text_col: str = "text",
                  metadata: Iterable[str] = ("n_chars",)) -> Column:
    """Column with the score (0 to 1, higher is better) of each whole text.

    Null texts are scored as empty ones and null metadata as zero.
    """
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def compute(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        parts = [shared.value.score(_feature_rows(texts[at:at + TEXTS_AT_ONCE],
                                                  numbers[at:at + TEXTS_AT_ONCE]))
                 for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return compute(*_inputs(text_col, metadata))
