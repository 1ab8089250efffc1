"""Repeated passages against a direct search; all texts are made up for these tests."""

import random
import re

from metacohort.llm.passage_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, key string, block int"  # two columns whose names the operator uses itself


def expected(rows, width):
    texts = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows]
    first = {}
    for d, w in texts:
        for i in range(len(w) - width + 1):
            s = tuple(w[i : i + width])
            first[s] = min(d, first.get(s, d))
    out = []
    for d, w in texts:
        gone = {i + k for i in range(len(w) - width + 1) if first[tuple(w[i : i + width])] < d for k in range(width)}
        out.append((d, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out)


def random_rows(seed=1):
    rng = random.Random(seed)
    some = lambda n: [rng.choice("abcdefgh") + rng.choice(["é", "x", " ", "-"]) for _ in range(n)]
    passages = [some(rng.randint(5, 60)) for _ in range(12)]
    rows = []
    for d in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += some(rng.randint(0, 30)) + (rng.choice(passages) if rng.random() < 0.7 else [])
        rows.append((rng.randint(0, 120), rng.choice([" ", "\n", " \t"]).join(words), "x", 1))
    rows += rows[:5] + [(500 + k, rows[7][1], "x", 1) for k in range(20)]  # repeated rows and many copies
    return rows + [(3, None, "x", 1), (4, "", None, None), (900, " ".join(["so"] * 3000), "x", 1), (901, " ".join(["so"] * 2000), "x", 1)]


def test_removed_passages_match_a_direct_search(spark):
    rows = random_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for width in (10, 13):
        left = drop_repeated_passages(docs, width)
        assert sorted(tuple(r)[:4] for r in left.collect()) == expected(rows, width)


def test_a_passage_is_removed_whole_and_once(spark):
    passage = " ".join(f"w{k}" for k in range(70))
    rows = [(1, f"a {passage} b"), (2, f"c d {passage} e"), (3, " ".join(passage.split()[:49]))]
    left = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_repeats) for r in left] == [(0, 0), (70, 1), (0, 0)]
    assert left[1].text == "c d e"


def test_an_empty_table_stays_empty(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
