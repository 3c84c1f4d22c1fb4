import hashlib
import random

from pyspark.sql import functions as F

from riskframe.llm.manifest import folded, proof_digest, prove_rows

SCHEMA = "doc_id long, text string, source string, leaf int"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level, fan_out):
    """Root of a list of digests, and the siblings of each of them on the way there."""
    below = [[i] for i in range(len(level))]
    proofs = [[] for _ in level]
    while len(level) > 1:
        parents, covered = [], []
        for start in range(0, len(level), fan_out):
            run = level[start:start + fan_out]
            for at in range(len(run)):
                for leaf in below[start + at]:
                    proofs[leaf] += run[:at] + run[at + 1:]
            parents.append(digest(*run))
            covered.append(sum(below[start:start + fan_out], []))
        level, below = parents, covered
    return level[0], proofs


def plain_manifest(rows, fan_out=3):
    def leaf(row):
        values = [row[0], row[2], row[1]]
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    def nulls_first(value):
        return (value is not None, value if value is not None else 0)

    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        keys = sorted(((r[0], leaf(r)) for r in rows if r[2] == source),
                      key=lambda k: (nulls_first(k[0]), k[1]))
        trees.append((keys, *plain_tree([k[1] for k in keys], fan_out)))
    root, upper = plain_tree([t[1] for t in trees], fan_out)
    return sorted(
        (str(doc_id), leaf_digest, subroot, root, digest(*proof, *above))
        for (keys, subroot, proofs), above in zip(trees, upper)
        for (doc_id, leaf_digest), proof in zip(keys, proofs))


def found(docs, **options):
    proofs = prove_rows(docs, COLUMNS, **options).withColumn("proof", proof_digest())
    proofs = proofs.withColumn("again", folded("leaf", "path")).collect()
    assert all(r.again == r.root for r in proofs)
    return sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof) for r in proofs)


def test_proofs_match_a_plain_tree(spark):
    pick = random.Random(3)
    rows = [(i, f"text {i}\n", pick.choice(["a", "a", "a", "b", "É", "", None]), 0)
            for i in range(300)]
    # Repeated rows and ids, nulls, empty and long texts, and a source with one row.
    rows += [rows[5], (5, "other", rows[5][2], 0), (None, None, "a", 0), (None, "", None, 0),
             (900, "x" * 300_000, "b", 0), (901, "alone", "z", 0)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(7)) == plain_manifest(rows)


def test_small_tables_and_other_widths(spark):
    for count in (0, 1, 2, 3, 4, 10):
        rows = [(i, "t", "a", 0) for i in range(count)]
        want = plain_manifest(rows) if rows else []
        assert found(spark.createDataFrame(rows, SCHEMA)) == want
    rows = [(i, "t", str(i % 9), 0) for i in range(70)]
    assert found(spark.createDataFrame(rows, SCHEMA), fan_out=2) == plain_manifest(rows, 2)


def test_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "a", 0) for i in range(20)], SCHEMA)
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(None)
    proofs = prove_rows(docs, COLUMNS, carry={"changed": changed})
    proofs = proofs.withColumn("again", folded("coalesce(changed, leaf)", "path"))
    assert [r.id for r in proofs.filter("again != root").collect()] == [7]
