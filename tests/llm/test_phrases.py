"""Set phrases against direct counts; all texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from metacohort.llm import phrases
from metacohort.llm.tries import Trie

SCHEMA = "doc_id long, lang string, text string, id long, n long"  # two columns whose names the operator uses itself


def expected(rows, max_words, min_count, top):
    count, total = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count[lang].update(tuple(w[i : i + k]) for k in range(1, max_words + 1) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in count.items():
        known, ranked = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, []
        for p, a in known.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in known.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


def test_collocations_match_direct_counts(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Red", "red", "fox", "é", "É", "new", "york", "a-b", "city", "x" * 300]
    rows = []
    for d in range(300):
        words = [rng.choice(["new york", "New York city", "red fox", *vocabulary]) for _ in range(rng.randint(0, 40))]
        rows.append((d, rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words), 1, 1))
    rows += [(1, "en", None, 1, 1), (2, "xx", "", 1, 1), (3, "en", "so " * 5000, 1, 1)] + rows[:20]  # repeated rows count again
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for max_words, top in ((3, 2000), (4, 7)):
        got = {tuple(r) for r in phrases.collocations(docs, max_words, 5, top=top).collect()}
        assert got == expected(rows, max_words, 5, top)


def test_several_tries_find_what_one_finds(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(d, "en", " ".join(rng.choices("abcdefgh", k=30)), 1, 1) for d in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(phrases, "TRIE_SIZE", 20)
    monkeypatch.setattr(phrases, "TRIES", 3)
    assert {tuple(r) for r in phrases.collocations(docs).collect()} == expected(rows, 3, 10, 2000)


def test_texts_are_read_once_for_each_length_however_many_tries_there_are(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(d, "en", " ".join(rng.choices("abcdefgh", k=30)), 1, 1) for d in range(60)]
    docs, readings = spark.createDataFrame(rows, SCHEMA), []
    read = type(docs).mapInPandas
    monkeypatch.setattr(type(docs), "mapInPandas", lambda *a, **k: readings.append(1) or read(*a, **k))
    monkeypatch.setattr(phrases, "TRIE_SIZE", 10)
    monkeypatch.setattr(phrases, "TRIES", 2)
    assert {tuple(r) for r in phrases.collocations(docs).collect()} == expected(rows, 3, 10, 2000)
    assert len(readings) == 3


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(3)
    text, piece = rng.zipf(1.3, 30_000).astype(np.uint64) % np.uint64(3000), np.sort(rng.integers(0, 3000, 30_000))
    known = np.unique(np.stack([text[:-2], text[1:-1], text[2:]], axis=1)[rng.random(29_998) < 0.5], axis=0)
    number = {tuple(p): k for k, p in enumerate(known.tolist())}
    at, phrase = Trie(known).find(text, piece)
    words, pieces = text.tolist(), piece.tolist()
    want = [(i, number[tuple(words[i : i + 3])]) for i in range(len(words) - 2) if tuple(words[i : i + 3]) in number and pieces[i] == pieces[i + 2]]
    assert list(zip(at.tolist(), phrase.tolist())) == want
