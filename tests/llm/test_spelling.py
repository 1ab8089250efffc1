"""Spelling variants against a comparison of all pairs; all words are made up for these tests."""

import random
import re
from collections import Counter

from metacohort.llm.spelling import variant_groups


def edits_of(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected_groups(texts):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    letters, near, form = set("".join(words)), {}, {}
    for w in words:
        near[w] = sorted(edits_of(w, letters) & set(words), key=lambda v: (-words[v], v))
        form[w] = near[w][0] if near[w] and words[near[w][0]] >= 2 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcé", k=rng.randint(4, 7))) for _ in range(40)]
    texts = [None, "", "123 --", "x" * 3000, "x" * 3000 + " " + "x" * 2999, "x" * 2999 + "\n" + "x" * 3000, "x" * 2999]
    for _ in range(200):
        words = rng.choices(base, [1 / (k + 1) for k in range(len(base))], k=rng.randint(1, 30))
        if rng.random() < 0.5:
            words[0] = words[0][:2] + words[0][3:]
        texts.append(rng.choice([" ", ", ", "1"]).join(words).replace("b", "B", 2).replace("é", "É", 1))
    texts += texts[10:20]  # repeated rows count again
    rows = [(k % 50, t, "x", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(5)
    got = variant_groups(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = {tuple(r) for r in got.collect()}
    assert found == expected_groups(texts)
    assert sum(r[1] is not None and r[2] != r[1] for r in found) > 0  # chains of several forms occur


def test_no_words_give_no_rows(spark):
    assert variant_groups(spark.createDataFrame([], "text string")).count() == 0
    assert variant_groups(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
