import hashlib
import random
from collections import defaultdict

from riskframe.llm.exact_dedup import drop_duplicates, duplicate_groups

SCHEMA = "doc_id long, text string, name string, digest int"


def expected(rows):
    groups = defaultdict(set)
    for doc_id, text, *_ in rows:
        groups[text or ""].add(doc_id)
    out = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i, text] = (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_groups_match_brute_force_over_many_rounds_of_naming(spark):
    # Texts of few letters, so that blocks and pairs repeat at all positions and lengths.
    pick = random.Random(3)
    rows = [(i, "".join(pick.choices("ab", k=pick.choice([0, 1, 4, 5, 8, 9, 16, 17, 40]))), "x", 1)
            for i in range(400)]
    rows += [(500, "é" * 9, "x", 1), (501, "é" * 9, None, None), (502, None, "x", 2),
             (503, "a" * 5000, "x", 1), (504, "a" * 5000, "x", 1), (505, "a" * 5001, "x", 1)]
    found = duplicate_groups(spark.createDataFrame(rows, SCHEMA), block_bytes=4).collect()
    assert len(found) == len(rows)
    texts = {i: text or "" for i, text, *_ in rows}
    want = expected(rows)
    for row in found:
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == want[row.id, texts[row.id]]


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "same", "a", 1), (1, "same", "b", 2), (1, "other", "a", 1), (None, "same", "a", 1),
            (None, "alone", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.id, r.text_sha256): (r.keep_id, r.group_size, r.kept)
             for r in duplicate_groups(docs).collect()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("same", "other", "alone")}
    assert found == {(1, sha["same"]): (1, 2, True), (None, sha["same"]): (1, 2, False),
                     (1, sha["other"]): (1, 1, True), (None, sha["alone"]): (None, 1, True)}
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "same", "a", 1), (1, "other", "a", 1), (None, "alone", "a", 1)], key=str)


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
