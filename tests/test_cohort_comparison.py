"""Groups of genomes across samples, against all pairs compared directly, on made-up sequences."""

import math
import random

from metacohort.operators import dereplicate


def _kmers(seqs, k=21):
    flip = str.maketrans("ACGT", "TGCA")
    runs = {s[i : i + k] for s in seqs for i in range(len(s) - k + 1)}
    return {min(r, r.translate(flip)[::-1]) for r in runs if set(r) <= set("ACGT")}


def _mutated(seq, rate, rng):
    return "".join(rng.choice("ACGT") if rng.random() < rate else c for c in seq)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    genomes = {}
    for n in range(4):
        base = "".join(rng.choices("ACGT", k=1500))
        for copy, rate in enumerate([0, 0, 0.03, 0.05, 0.08]):
            genomes[f"s{copy}", f"bin_{n}"] = [_mutated(base, rate, rng), "N" * 30 + base[:100]]
    flip = str.maketrans("ACGT", "TGCA")
    genomes["s1", "bin_0"] = [s.translate(flip)[::-1] for s in genomes["s0", "bin_0"][::-1]]
    genomes["s9", "short"] = ["ACGT"]
    quality = {g: (rng.randrange(50, 100) * 1.0, rng.randrange(5) * 1.0) for g in genomes}
    quality["s0", "bin_0"] = quality["s1", "bin_0"]

    kmers = {g: _kmers(seqs) for g, seqs in genomes.items()}
    group = {g: {g} for g in genomes}
    for a in genomes:
        for b in genomes:
            j = len(kmers[a] & kmers[b]) / max(len(kmers[a] | kmers[b]), 1)
            if j > 0 and -math.log(2 * j / (1 + j)) / 21 <= 0.05 and group[a] is not group[b]:
                merged = group[a] | group[b]
                for g in merged:
                    group[g] = merged
    best = {g: min(group[g], key=lambda m: (5 * quality[m][1] - quality[m][0], m)) for g in genomes}
    expected = {(*g, *best[g], len(group[g])) for g in genomes}
    assert len({tuple(b) for b in best.values()}) > 4

    pieces = [(s, b, f"c{b}{i}", seq) for (s, b), seqs in genomes.items() for i, seq in enumerate(seqs)]
    contigs = spark.createDataFrame(pieces, "sample string, bin string, contig string, seq string")
    mags = spark.createDataFrame([(*g, *q) for g, q in quality.items()], "sample string, MAG string, completeness double, contamination double")
    groups = dereplicate.dereplicate(mags.union(mags), contigs.drop("seq"), contigs.drop("bin"))
    assert {tuple(r) for r in groups.collect()} == expected
    kept = dereplicate.representatives(groups, contigs.drop("seq"), contigs.drop("bin"))
    assert {(r.sample, r.bin) for r in kept.collect()} == set(best.values())


def test_no_genomes(spark):
    mags = spark.createDataFrame([], "sample string, MAG string, completeness double, contamination double")
    contigs = spark.createDataFrame([], "sample string, bin string, contig string, seq string")
    assert dereplicate.dereplicate(mags, contigs, contigs).count() == 0
