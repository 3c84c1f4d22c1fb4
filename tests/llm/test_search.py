import math
import random
import re
from collections import Counter

from riskframe.llm.search import search

DOCS = "doc_id long, text string, item_id int, score string"
ITEMS = "item_id long, text string, doc_id int"


def plain_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, top):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text, *_ in docs]
    lengths = [sum(c.values()) for _, c in counted]
    documents, words = sum(n > 0 for n in lengths), sum(lengths)
    wanted = {}
    for item, text, _ in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, found in wanted.items():
        scores = []
        for (doc_id, counts), n in zip(counted, lengths):
            score = 0
            for term in found & set(counts):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                norm = 100 - 50 + 50 * n * documents // words
                score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 20 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(str(item), rank, doc_id, -score)
                for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=lambda r: r[:2])


def rows_for(pick, count):
    common = [f"w{i}" for i in range(90)]
    texts = [" ".join(pick.choices(common, k=pick.randrange(1, 60))) for _ in range(count)]
    docs = [(i, text, 0, "x") for i, text in enumerate(texts)]
    return docs + [(None, texts[0], 0, ""), (2000, None, 0, ""), (2001, " .,_ ", 0, None),
                   (2002, "É é Àb,C1_d\x00e w1\x7fw2", 1, ""), (3, texts[3], 0, "x"),
                   (2003, "w1 w5 " * 60_000, 0, "")]


def test_places_match_scoring_every_document(spark):
    pick = random.Random(8)
    docs = rows_for(pick, 400)
    items = [(1, "W1 w2, w3", 0), (2, "é àb c1 D", 0), (3, None, 0), (4, "nowhere", 0),
             (5, " ".join(f"w{i}" for i in range(85)), 0), (6, docs[7][1], 0), (6, "w80", 0),
             (None, "w4 w4", 0)]
    found = search(spark.createDataFrame(docs, DOCS).repartition(3),
                   spark.createDataFrame(items, ITEMS), top=20)
    assert sorted(((str(r.item), r.rank, r.id, r.score) for r in found.collect()),
                  key=lambda r: r[:2]) == plain_search(docs, items, 20)


def test_blocks_of_items_change_nothing(spark):
    pick = random.Random(9)
    docs = rows_for(pick, 60)
    items = [(i, " ".join(f"w{pick.randrange(90)}" for _ in range(5)), 0) for i in range(12)]
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS),
                   top=5, block_bytes=80)
    assert sorted(((str(r.item), r.rank, r.id, r.score) for r in found.collect()),
                  key=lambda r: r[:2]) == plain_search(docs, items, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert search(docs, items).count() == search(docs, one).count() == 0
