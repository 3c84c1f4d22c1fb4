"""All stages in a row over made-up documents, labels and odd rows."""

import random

import pytest

import corpus_pipeline
from riskframe.llm.common import saved

# The last columns bear names that the stages use for columns of their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, "
          "copies string, digest string, due string, row string")
ODD = [None, None, None, "x", "y", "z", None]


def prose(pick, words=120):
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randrange(2, 9)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(5)
    texts = {i: prose(pick) for i in range(300)}
    junk = {i: " ".join(word.upper() + "!#" for word in prose(pick).split())
            for i in range(300, 500)}
    copies = {1000 + i: texts[7] for i in range(20)}
    near = {2000: prose(pick, 2000)}
    near[2001] = near[2000] + " end"
    every = texts | junk | copies | near
    rows = [(i, text, "en", f"s{i % 3}", len(text), "x", None, "y", "z", "r")
            for i, text in every.items()]
    rows += [rows[3], (None, prose(pick), *ODD, "r"), (3000, None, *ODD, "r"), (3001, "", *ODD, "r")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300)) for i in range(500)] + [(None, 1), (4, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == columns
            ids[name] = [row.doc_id for row in docs.select("doc_id").collect()]
    good, distinct, far = (set(ids[name]) for name in ("quality", "exact duplicates",
                                                       "near duplicates"))
    assert good >= {*range(300), *range(1000, 1020), 2000, 2001} and not good & {*range(300, 500)}
    assert {i for i in distinct if i is not None and (i == 7 or 1000 <= i < 1020)} == {1019}
    assert len(ids["exact duplicates"]) == len(distinct)
    assert len(far & {2000, 2001}) == 1 and far >= {*range(300)} - {7}
    assert set(ids["mixing"]) <= far
    packed = {row.id for row in docs.select("id").collect()}
    assert packed == set(ids["mixing"])


def test_sequences_follow_the_written_order(spark, tmp_path):
    """Files that grow from first to last, which Spark reads largest first."""
    pick = random.Random(6)
    parts = [[(10 * part + i, prose(pick, 1500)) for i in range(part + 1)] for part in range(6)]
    rows = spark.sparkContext.parallelize(parts, len(parts)).flatMap(list)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    assert len(docs.inputFiles()) == 6
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    # A full sequence of its own begins every document.
    begins = packed.filter("start = 0 and length = 1024").orderBy("sequence_id").collect()
    assert [row.id for row in begins] == [i for part in parts for i, _ in part]


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
