import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, vector string"


def exact(vectors, query, count):
    ids = np.array([i for i in vectors if i != query])
    rows = np.array([vectors[i] for i in ids], dtype=np.float64)
    own = np.array(vectors[query], dtype=np.float64)
    scores = rows @ own / np.linalg.norm(rows, axis=1) / np.linalg.norm(own)
    best = np.lexsort((ids, -np.round(scores, 12)))[:count]
    return list(zip(ids[best].tolist(), scores[best].tolist()))


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 32))
    data = (centres[random.integers(0, 12, 4000)] + random.normal(size=(4000, 32))).astype(np.float32)
    vectors = {i: row.tolist() for i, row in enumerate(data)}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    rows = nearest(frame, F.col("vec_id") % 50 == 0, sample_rows=1000, candidates=500).collect()
    assert len(rows) == 80 * 5
    hits = 0
    for row in rows:
        want = dict(exact(vectors, row.query_id, 5))
        hits += row.id in want
        if row.id in want:
            assert abs(row.score - want[row.id]) < 1e-12
    assert hits / len(rows) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0]
    rows = [(i, same, "x") for i in range(0, 30)]
    rows += [(100, [2.0, 4.0], "x"), (101, [-1.0, 0.5], "x"), (102, None, "x"), (103, [0.0, 0.0], "x"),
             (104, [float("nan"), 1.0], "x"), (105, [None, 1.0], "x"), (106, [float("inf"), 1.0], "x"),
             (None, same, "x"), (3, same, "x")]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 10, 100, 103)).collect()
    answers = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        answers.setdefault(row.query_id, []).append(row.id)
    assert answers == {0: [1, 2, 3, 4, 5], 10: [0, 1, 2, 3, 4], 100: [0, 1, 2, 3, 4]}


def test_fewer_rows_than_neighbours(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [1.0, 1.0], "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest(frame, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2), (2, 1)]
    assert nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest(frame.filter("vec_id = 0"), F.col("vec_id") == 0).count() == 0


def test_leaves_dealt_to_small_groups_give_the_same_answers(spark):
    random = np.random.default_rng(6)
    rows = [(i, row.tolist(), "x") for i, row in enumerate(random.normal(size=(600, 8)))]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole, dealt = (sorted(nearest(frame, F.col("vec_id") % 20 == 0, leaf_size=32, candidates=300,
                                   group_rows=size).collect()) for size in (50000, 5))
    assert len(whole) == 30 * 5 and whole == dealt


def test_vectors_of_different_lengths_fail(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [1.0], "x")], SCHEMA)
    with pytest.raises(ValueError, match="1 to 2 numbers"):
        nearest(frame, F.col("vec_id") == 0)
