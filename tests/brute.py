"""Plain-Python statements of the algorithmic jobs, used to check the Spark versions on small tables."""

from __future__ import annotations

import math
from itertools import product

CODE = {"".join(c): aa for c, aa in zip(product("TCAG", repeat=3), "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG")}
COMP = {"A": "T", "C": "G", "G": "C", "T": "A", "N": "N"}


def revcomp(s: str) -> str:
    return "".join(COMP.get(b, b) for b in reversed(s))


def orfs(sample: str, contig: str, seq: str, min_codons: int = 100):
    """Every ORF of one contig, scanned codon by codon."""
    L = len(seq)
    found = []
    for strand, s in (("+", seq), ("-", revcomp(seq))):
        for f in range(3):
            codons = [s[i:i + 3] for i in range(f, L - 2, 3)]
            start = None
            for j, c in enumerate(codons):
                aa = CODE.get(c, "X")
                if aa == "*":
                    if start is not None and j - start >= min_codons:
                        prot = "".join(CODE.get(x, "X") for x in codons[start:j])
                        a, b = f + 3 * start + 1, f + 3 * j + 3
                        if strand == "+":
                            found.append((a, b, strand, prot))
                        else:
                            found.append((L - b + 1, L - a + 1, strand, prot))
                    start = None
                elif aa == "M" and start is None:
                    start = j
    found.sort(key=lambda r: (r[0], r[1]))
    found.sort(key=lambda r: (r[0], r[2]))
    return [(sample, f"{contig}_{i + 1}", contig, a, b, st, p) for i, (a, b, st, p) in enumerate(found)]


def greedy_bins(members: dict[str, set[str]], lengths: dict[str, int], markers: dict[str, list[str]],
                r: int = 51, threshold: float = 0.001):
    """Whole-sample greedy bin selection, rescoring every bin after every pick."""
    live = {b: set(c) for b, c in members.items()}
    out = []
    while True:
        scored = []
        for b, cs in live.items():
            counts: dict[str, int] = {}
            for c in cs:
                for m in markers.get(c, []):
                    counts[m] = counts.get(m, 0) + 1
            u = len(counts)
            if u == 0:
                continue
            t = sum(counts.values())
            d = sum(1 for v in counts.values() if v > 1)
            score = u / r - 0.6 * d / u - 0.5 * (t - u) / r
            ls = sorted((lengths.get(c, 0) for c in cs), reverse=True)
            total, run, n50 = sum(ls), 0, 0
            for x in ls:
                run += x
                if 2 * run >= total:
                    n50 = x
                    break
            scored.append((-score, -n50, -total, b, score))
        if not scored:
            break
        scored.sort()
        _, _, _, best, score = scored[0]
        if score < threshold:
            break
        taken = live.pop(best)
        out += [(best, c, score) for c in taken]
        for b in live:
            live[b] = live[b] - taken
    return out


def tetra_vector(seq: str) -> list[float]:
    canon = sorted({min("".join(p), revcomp("".join(p))) for p in product("ACGT", repeat=4)})
    idx = {k: i for i, k in enumerate(canon)}
    counts = [0] * len(canon)
    for i in range(len(seq) - 3):
        k = seq[i:i + 4]
        if all(b in "ACGT" for b in k):
            counts[idx[min(k, revcomp(k))]] += 1
    total = sum(counts)
    return [c / total if total else 0.0 for c in counts]


def distance(a: list[float], b: list[float]) -> float:
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))
