import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm.packing import load_encoding, pack_documents, token_ids

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(rank_file, tokenizer):
    encoding, pick = load_encoding(rank_file), random.Random(1)
    letters = [chr(c) for c in range(1, 0x3000)] + list("　中﻿\U0001f600 '\n\t  ")
    texts = ["", " ", "It's  10,000 x\n\n y's ", "a<|endoftext|>b", "x" * 20000, " <|endoftext|>"]
    texts += ["".join(pick.choices(letters, k=60)) for _ in range(500)]
    for text in texts:
        assert (encoding.encode_to_numpy(text, allowed_special="all").tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_round_trip(spark, rank_file, tokenizer):
    pick = random.Random(2)
    texts = {i: " ".join(f"word{pick.randrange(99)}" for _ in range(pick.choice([0, 3, 40, 300, 2000])))
             for i in range(150)} | {1000: None, 1001: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(7)
    rows = pack_documents(docs, rank_file, window=256, open_windows=4, merge_partitions=3).collect()

    documents, sequences = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert ids.size == row.length > 0 and zlib.crc32(row.ids) == row.ids_crc32
        documents.setdefault(row.id, []).append((row.start, row.doc_tokens, ids.tolist()))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert documents.keys() == texts.keys()
    for doc_id, text in texts.items():
        pieces = sorted(documents[doc_id])
        joined = sum((ids for *_, ids in pieces), [])
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {total for _, total, _ in pieces} == {len(joined)}
        assert [start for start, *_ in pieces] == [
            sum(len(ids) for *_, ids in pieces[:i]) for i in range(len(pieces))]
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) == 256 and sum(length < 256 for length in lengths) <= 3


def test_null_ids_repeats_and_empty_table(spark, rank_file):
    docs = spark.createDataFrame([(None, "a", "x"), (2 ** 60 + 1, "a", "x"), (2 ** 60 + 1, "a", "x")],
                                 SCHEMA)
    rows = pack_documents(docs, rank_file, with_ids=False).collect()
    assert sorted(str(r.id) for r in rows) == [str(2 ** 60 + 1)] * 2 + ["None"]
    assert all(r.ids is None for r in rows)
    assert pack_documents(docs.limit(0), rank_file).count() == 0


def test_very_long_white_space(spark, rank_file, tokenizer):
    runs = [" " * 1_000_000, "\n" * 1_000_001, " \t\n\u3000" * 300_000, " " * 10_000, "\t" * 9_999]
    texts = [f"{before}{run}{after}" for run in runs
             for before, after in (("", ""), ("a b", "c"), ("x\n", "'s"), ("<|endoftext|>", ", 1"))]
    texts.append("a".join(runs) + "b")
    encoding = load_encoding(rank_file)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids(encoding, text).tolist() for text in texts] == want
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts[:8])], SCHEMA)
    totals = {row.id: row.doc_tokens for row in pack_documents(docs, rank_file).collect()}
    assert totals == {i: len(ids) + 1 for i, ids in enumerate(want[:8])}
