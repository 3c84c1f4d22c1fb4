"""Packing tokenised documents into training sequences with a bounded set of open windows.

Each partition keeps a fixed number of partly filled windows. A document goes where
it leaves the least room. When it fits nowhere and no window may be added, the
fullest window is filled up with its first tokens and leaves. What is still open at
the end of the partitions is merged.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved

# How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 10_000
LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{{LONG_RUN},}}")

PIECE = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
         "ids_crc32 long, ids binary")
COLUMNS = ["id", *(column.split()[0] for column in PIECE.split(", "))]
PIECES_AT_ONCE = 4096


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens and their ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text, with very long runs of white space encoded on their own.

    The split pattern goes back over a whole run and needs memory for each character, which
    ends the process from about half a million on. A run is one piece up to its last
    character, which belongs to the word behind it, so cutting there changes no id.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [encoding.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32)]
        done = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[done:], allowed_special="all")])


class Windows:
    """Open windows of one partition; ``place`` returns the pieces of those that became full.

    A piece is (id, first position, tokens, tokens of its document, sequence id, offset).
    """

    def __init__(self, size: int, limit: int, next_id: int):
        self.size, self.limit, self.next_id = size, limit, next_id
        self.rooms: list[tuple[int, int]] = []  # (room left, sequence id), smallest first
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, doc_id, ids: np.ndarray) -> list[tuple]:
        full, start = [], 0
        while start < ids.size:
            length = min(ids.size - start, self.size)
            at = bisect_left(self.rooms, (length, -1))
            if at == len(self.rooms):
                if len(self.rooms) < self.limit or length == self.size:
                    self.rooms.append((self.size, self.next_id))
                    self.pieces[self.next_id] = []
                    self.next_id += 1
                else:
                    at, length = 0, self.rooms[0][0]
            room, sequence = self.rooms.pop(at)
            # A copy, so that an open window does not hold on to the whole document.
            self.pieces[sequence].append((doc_id, start, ids[start:start + length].copy(),
                                          ids.size, sequence, self.size - room))
            if room == length:
                full.extend(self.pieces.pop(sequence))
            else:
                insort(self.rooms, (room - length, sequence))
            start += length
        return full


def _batch(pieces: list[tuple], id_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    doc_ids, starts, ids, totals, sequences, offsets = zip(*pieces)
    parts = [part.tobytes() for part in ids]
    numbers = [starts, [part.size for part in ids], totals, sequences, offsets,
               [zlib.crc32(part) for part in parts]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, id_type), *[pa.array(column, pa.int64()) for column in numbers],
         pa.array(parts if with_ids else [None] * len(parts), pa.binary())], names=COLUMNS)


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024, open_windows: int = 64, separator: int = 0,
                   merge_partitions: int = 64, with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents into sequences of ``window`` tokens.

    Returns one row per piece: ``id``, ``start`` and ``length`` within the document's
    tokens, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``ids_crc32`` and
    ``ids``, the tokens as little-endian unsigned 32-bit integers (null unless
    ``with_ids``). Every document ends with ``separator``, so null and empty texts take
    one token. Repeated rows are packed again. An empty table gives an empty result.

    ``merge_partitions`` partitions share one merge of at most ``open_windows`` windows
    each. Every sequence but the last of a merge is full. ``rank_file`` is read by the
    driver and sent to the executors.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}"
    docs.sparkSession.sparkContext.addFile(rank_file)
    rank_name = rank_file.rsplit("/", 1)[-1]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(rank_name))
        windows = Windows(window, open_windows, TaskContext.get().partitionId() << 32)
        id_type = None

        def marked(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
            batch = _batch(pieces, id_type, with_ids or is_open)
            return batch.append_column("is_open", pa.array([is_open] * len(pieces)))

        for batch in batches:
            id_type, done = batch.schema.field("id").type, []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = token_ids(encoding, text.as_py() or "")
                done += windows.place(doc_id, np.append(ids, separator).astype("<u4"))
                if len(done) >= PIECES_AT_ONCE:
                    yield marked(done, False)
                    done = []
            if done:
                yield marked(done, False)
        if left := [piece for pieces in windows.pieces.values() for piece in pieces]:
            yield marked(left, True)

    def merge(group: pa.Table) -> pa.Table:
        """Fill windows one after another with what was left open; their ids are used again."""
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        names = iter(group.column("sequence_id").unique().to_pylist())
        out, sequence, used = [], next(names), 0
        for row in group.to_pylist():
            ids, start = np.frombuffer(row["ids"], dtype="<u4"), 0
            while start < ids.size:
                if used == window:
                    sequence, used = next(names), 0
                part = ids[start:start + window - used]
                out.append((row["id"], row["start"] + start, part, row["doc_tokens"], sequence,
                            used))
                start, used = start + part.size, used + part.size
        return pa.Table.from_batches([_batch(out, group.schema.field("id").type, with_ids)])

    packed = saved(rows.mapInArrow(pack, f"{schema}, is_open boolean"), "packed")
    merged = (packed.filter("is_open")
              .groupBy(F.floor(F.shiftright("sequence_id", 32) / merge_partitions))
              .applyInArrow(merge, schema))
    return packed.filter("not is_open").select(*COLUMNS).union(merged)
