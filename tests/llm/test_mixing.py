import random
import re

import pytest
from pyspark.sql import functions as F

from riskframe.llm.jobs import mix_sources
from riskframe.llm.mixing import due, in_training_order, mix

SCHEMA = "doc_id long, text string, source string, size int, target string"


def expected_targets(sizes):
    """Targets by repeated sharing: weights 1, 2, 3, ..., at most three times each size."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(sources)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        level = (total - sum(full.values())) / sum(rest.values())
        above = [s for s, w in rest.items() if level * w > 3 * sizes[s]]
        if not above:
            return full | {s: level * w for s, w in rest.items()}
        full |= {s: 3 * sizes[s] for s in above}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    sources = ["a"] * 300 + ["b"] * 100 + ["é"] * 10 + ["Z"] * 60 + [None] * 50 + ["tiny"] * 2
    rows = [(i, " ".join(["w"] * pick.randrange(1, 250)), source, 1, "x")
            for i, source in enumerate(sources)]
    return rows + [(9000, None, "a", 1, "x"), (9001, "", "none", 1, "x"), (9002, " \n a\x0bb ", "b", 1, "x")]


def test_targets_and_words_taken(spark, rows):
    found = mix(spark.createDataFrame(rows, SCHEMA), chunks=8).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    by_source = {}
    for i, _, source, *_ in rows:
        by_source[source] = by_source.get(source, 0) + sizes[i]
    want = expected_targets(by_source)
    assert len(found) == len(rows)
    taken = dict.fromkeys(by_source, 0)
    for row in found:
        assert row.size == sizes[row.id] and row.source_size == by_source[row.source]
        assert row.target == pytest.approx(want[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        taken[row.source] += row.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 15, source


def test_a_very_long_document_keeps_no_source_from_its_target(spark):
    """Wherever it stands in the order, shorter ones fill what it leaves open."""
    pick = random.Random(3)
    rows = [(1000 * at + i, " ".join(["w"] * size), f"s{at:02}", 1, "x")
            for at in range(12)
            for i, size in enumerate([500, *(pick.randrange(1, 40) for _ in range(25))])]
    off, shortest = {}, {}
    for row in mix(spark.createDataFrame(rows, SCHEMA)).collect():
        off[row.source] = off.get(row.source, -row.target) + row.taken
        assert row.copies <= 3
        if row.copies == row.target // row.source_size:
            shortest[row.source] = min(row.size, shortest.get(row.source, row.size))
    # Were more missing than half of a document without an extra copy, one would come nearer.
    assert all(abs(off[source]) <= shortest[source] / 2 for source in off), off


def test_reruns_agree_whatever_the_partitions(spark, rows):
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(n) for n in (2, 9)]
    first, second = (sorted(map(str, mix(frame).collect())) for frame in frames)
    assert first == second


def test_due_inverts_the_cumulative_demand(spark):
    rows = [(q / 10, a, b) for q in range(11) for a, b in ((1.0, 3.0), (3.0, 1.0), (2.0, 2.0))]
    frame = spark.createDataFrame(rows, "share double, first double, last double")
    for row in frame.withColumn("t", due(F.col("share"), F.col("first"), F.col("last"))).collect():
        supplied = row["first"] * row.t + (row["last"] - row["first"]) * row.t ** 2 / 2
        assert supplied == pytest.approx(row.share * (row["first"] + row["last"]) / 2)


def test_training_order_holds_every_copy(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs)
    ordered = in_training_order(docs, mixed)
    assert ordered.columns == docs.columns
    copies = {row.id: row.copies for row in mixed.collect()}
    found = [row.doc_id for row in ordered.collect()]
    assert {i: found.count(i) for i in copies} == copies
    # Source "b" weighs more than "Z" and comes later on average.
    mean = {s: sum(at for at, i in enumerate(found) if rows_source(rows, i) == s)
            / max(1, sum(rows_source(rows, i) == s for i in found)) for s in ("b", "Z")}
    assert mean["Z"] < mean["b"]


def test_every_copy_has_its_position_in_training(spark, rows, tmp_path):
    rows = rows + [(None, "", "a", 1, "x")] * 3 + [(5, "w w", "a", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    found = mix_sources(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and any(row.copies == 0 for row in found)
    assert all(len(row.positions) == row.copies for row in found)
    assert sorted(at for row in found for at in row.positions) == [*range(sum(r.copies for r in found))]

    # The moment at which a source whose weight runs from first to last has supplied the share.
    plan = {(r.id, r.source, r.size): r for r in mix(docs).collect()}
    moments = []
    for row in found:
        of = plan[row.doc_id, row.source, row.size]
        first, last = of.start_weight, of.end_weight
        for turn, at in enumerate(row.positions):
            share = min(1, (turn * of.source_size + of.before) / max(of.target, 1))
            slope, mean = last - first, (first + last) / 2
            moments.append((at, share if not slope else
                            ((first ** 2 + 2 * slope * mean * share) ** 0.5 - first) / slope))
    times = [moment for _, moment in sorted(moments)]
    assert all(a <= b + 1e-9 for a, b in zip(times, times[1:]))


def rows_source(rows, doc_id):
    return next(source for i, _, source, *_ in rows if i == doc_id)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix(docs).count() == 0
    assert in_training_order(docs, mix(docs)).count() == 0
