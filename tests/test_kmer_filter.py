"""The filter that spares k-mers the shuffle before taxonomic calls; all numbers and proteins are made up."""

import random

import numpy as np
from metacohort.functions.filters import number_filter


def test_filter_keeps_all_known_numbers_and_few_others(spark):
    rng = np.random.default_rng(4)
    known, others = rng.integers(0, 1 << 60, 20_000), rng.integers(0, 1 << 60, 20_000)
    may_hold = number_filter(spark.createDataFrame([(int(n),) for n in known] + [(None,)], "kmer long"), "kmer")
    assert may_hold(known).all()
    assert may_hold(others).mean() < 0.1
    assert not number_filter(spark.createDataFrame([], "kmer long"), "kmer")(others).any()
