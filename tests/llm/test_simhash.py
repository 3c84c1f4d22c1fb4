import random

import numpy as np
import xxhash

from riskframe.llm.simhash import (drop_near_duplicates, fingerprint, near_duplicates, near_pairs,
                                   pivot_set)

SCHEMA = "doc_id long, text string, bits int"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest node that each of ``nodes`` reaches, by visiting all pairs."""
    root = {}
    for start in sorted(nodes):
        if start in root:
            continue
        root[start], todo = start, [start]
        while todo:
            at = todo.pop()
            for other in nodes:
                if other not in root and linked(at, other):
                    root[other] = start
                    todo.append(other)
    return root


def test_fingerprint_follows_its_definition(spark):
    for text in (None, "", " \t ", "One", "A b c", "a B c d", "É é x\x0by z é w", "a b c d " * 300):
        assert fingerprint(text.encode() if text else None) == plain_fingerprint(text)
    long = " ".join(str(i) for i in range(70_000))
    words = long.encode().split()
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42)
                       for i in range(len(words) - 3)], dtype=np.uint64)
    majority = sum(1 << b for b in range(64)
                   if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert fingerprint(long.encode()) == majority


def test_groups_match_all_pairs(spark):
    pick = random.Random(5)
    rows = [(100 + i, text, i) for i, text in enumerate([None, "", "  ", "one", "ONE"])]
    for group in range(25):
        words = [f"w{pick.randrange(10 ** 6)}" for _ in range(250)]
        for _ in range(pick.choice([1, 2, 8])):
            words[pick.randrange(250)] = "changed"
            rows.append((1000 + len(rows), " ".join(words), 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    bits = {i: plain_fingerprint(text) for i, text, _ in rows}
    want = components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    found = {r.id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (bits[i], want[i]) for i in bits}
    assert len(set(want.values())) < len(rows) - 20
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_no_link_is_lost_at_the_greatest_distance(spark):
    """Chains and dense balls of fingerprints, linked through exactly four changed bits."""
    pick = random.Random(9)
    values = set()
    for _ in range(40):
        at = pick.getrandbits(64)
        for _ in range(pick.choice([1, 5, 12])):
            values.add(at)
            for bit in pick.sample(range(64), pick.choice([1, 4, 4, 5])):
                at ^= 1 << bit
    centre = pick.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    want = components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "bits long")
    links = {(r.a % (1 << 64), r.b % (1 << 64)) for r in near_pairs(frame).collect()}
    joined = components(values, lambda a, b: (a, b) in links or (b, a) in links)
    assert joined == want
    assert len(links) < 16 * len(values)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(2, "a b c d e", 1), (2, "a b c d e", 1), (None, "a b c d e", 1), (None, "x y z q", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted([(r.id, r.component_id) for r in near_duplicates(docs).collect()], key=str)
    assert found == [(2, 2), (2, 2), (None, 2), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert len(pivot_set(16)) == 16
