import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.quality import (BYTES_AT_ONCE, FactorisationMachine, WORD_BUCKETS, features,
                                   quality_score, train, word_counts)

SCHEMA = "doc_id long, text string, n_chars long, score string"


def test_identity_equals_the_sum_over_all_pairs():
    random_ = np.random.default_rng(1)
    machine = FactorisationMachine(random_.normal(size=9), random_.normal(size=(9, 3)))
    rows = random_.normal(size=(5, 9))
    for row, raw in zip(rows, machine.raw(rows)):
        pairs = sum(machine.factors[i] @ machine.factors[j] * row[i] * row[j]
                    for i in range(9) for j in range(i))
        assert raw == pytest.approx(row @ machine.linear + pairs)


def test_words_are_counted_wherever_they_stand():
    counts = word_counts(b"one two\n ONE  three\tone")
    assert counts.sum() == 5 and counts.max() == 3
    assert (word_counts(b" one ") > 0).argmax() == counts.argmax()
    assert word_counts(b"").sum() == word_counts(b" \n").sum() == 0
    assert word_counts(b"ab " * 700_000).max() >= 699_998
    assert np.isfinite(features(None, [None, -3.0])).all()
    assert features(b"a", [1.0]).size == WORD_BUCKETS + 11


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose and junk of three kinds."""
    pick = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(pick.choices("aeioulnrst", k=pick.randrange(2, 9))) for _ in range(80)]
        good = i % 3 > 0
        if not good:
            words = pick.choice([[w + "###" for w in words], [w.upper() + "!!" for w in words],
                                 [words[0]] * 80])
        text = " ".join(words)
        rows.append((i, text, len(text), "x"))
        labels.append((i, int(good)))
    rows += [(2000, None, None, None), (2001, "", 0, "x"), (2002, "x" * 3_000_000, 5, "x")]
    return (spark.createDataFrame(rows, SCHEMA),
            spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, quality int"))


def test_accuracy_on_documents_not_learnt_from(spark, labelled):
    docs, labels = labelled
    machine = train(docs, labels.filter("doc_id % 2 = 0"))
    scored = docs.withColumn("value", quality_score(machine, spark))
    assert scored.filter("value is null or value < 0 or value > 1").count() == 0
    right = (scored.join(labels, "doc_id").filter("doc_id % 2 = 1 and quality is not null")
             .agg(F.avg(((F.col("value") >= 0.5).cast("int") == F.col("quality")).cast("int"))))
    assert right.first()[0] > 0.97


def test_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    machine = train(docs, labels.limit(0))
    values = docs.limit(5).select(quality_score(machine, spark).alias("v")).collect()
    assert all(row.v == pytest.approx(0.5, abs=0.05) for row in values)
    assert docs.limit(0).select(quality_score(machine, spark)).count() == 0


def test_words_at_the_border_of_a_part_stay_whole():
    words = b"alpha beta gamma delta "
    copies = BYTES_AT_ONCE // len(words) + 5
    counts = word_counts(words * copies)
    assert sorted(counts[counts > 0]) == [copies] * 4
