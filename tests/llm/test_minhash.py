import random

from riskframe.llm.minhash import band_rows, near_duplicates

SCHEMA = "doc_id long, text string, node int, kept string"


def plain_set(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def plain_groups(rows, width, percent):
    """Smallest id that each id reaches over pairs that are similar enough."""
    sets = [(row[0], plain_set(row[1], width)) for row in rows if row[0] is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (a, one) in enumerate(sets):
        for b, other in sets[:at]:
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in root}


def made_up_documents(pick, groups):
    rows = []
    for group in range(groups):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice([4, 60, 250]))]
        for _ in range(pick.choice([1, 2, 12])):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(words) // 25)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(10 ** 6)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words), 0, None))
    return rows


def check(spark, rows, **options):
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), **options)
    want = plain_groups(rows, options.get("shingle_words", 5), options.get("percent", 80))
    got = sorted((str(r.id), r.n_shingles, r.component_id, r.kept) for r in found.collect())
    width = options.get("shingle_words", 5)
    assert got == sorted((str(r[0]), len(plain_set(r[1], width)), want.get(r[0]),
                          want.get(r[0]) == r[0]) for r in rows)


def test_groups_match_all_pairs(spark):
    rows = made_up_documents(random.Random(4), 60)
    rows += [(2000, None, 1, ""), (2001, "", 1, ""), (2002, " \n\t ", 1, ""), (2003, "one", 1, ""),
             (2004, "ONE ", 1, ""), (2005, "one two", 1, ""), (2006, "É é", 1, ""),
             (2007, "é é", 1, ""), (None, rows[3][1], 1, ""), (None, None, 1, ""), rows[3],
             (2008, "a b c d e f g " * 60_000, 1, ""), (2009, "A b c d e f g " * 60_000, 1, "")]
    check(spark, rows, shingle_words=3, percent=85)


def test_hot_group_in_many_blocks(spark):
    """Copies of copies: a long chain of edits, most of them not similar to the first."""
    pick = random.Random(6)
    words, rows = [f"w{i}" for i in range(150)], []
    for at in range(150):
        words[pick.randrange(150)] = f"x{at}"
        rows.append((at * 11 % 997, " ".join(words), 0, ""))
    check(spark, rows, part_rows=20, held_rows=8)


def test_empty_table_and_bands(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [band_rows(p) for p in (50, 80, 85, 95)] == [3, 6, 8, 16]
