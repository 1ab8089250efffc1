"""Long texts in the n-gram join, on made-up random words."""

import random

import numpy as np

from metacohort.llm import ngram_join


def test_unlike_long_texts_are_parted_before_their_words_are_compared(spark, monkeypatch):
    made = random.Random(5)
    shared = "incomprehensibly uncharacteristically counterrevolutionary"
    texts = [" ".join([shared] + [f"w{made.randrange(10**6)}" for _ in range(6000)]) for _ in range(4)]
    texts.append(texts[0] + " and more")
    compared, sure_links = [], ngram_join._sure_links

    def counted(members, *args):
        compared.extend(r.doc_id for r in members.select("doc_id").collect())
        return sure_links(members, *args)

    monkeypatch.setattr(ngram_join, "_sure_links", counted)
    groups = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0}
    assert sorted(compared) == [0, 4]


def test_parities_of_any_lengths_differ_in_no_more_bits_than_the_sets():
    made = np.random.default_rng(3)
    grams = made.integers(0, 2**63, 9000, dtype=np.uint64)
    sets = [grams[:n] for n in (100, 900, 1000, 3000, 4000, 8000, 9000)]
    near = ngram_join.Similarity(80)
    bits = ngram_join.Parities([ngram_join.parity(s, near.bits(len(s))).tobytes() for s in sets])
    assert len(set(bits.length)) > 2
    for i, a in enumerate(sets):
        differ = bits.differ(np.full(len(sets), i), np.arange(len(sets)))
        assert all(d <= abs(len(a) - len(b)) for d, b in zip(differ, sets)) and differ[i] == 0
