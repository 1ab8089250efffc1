"""Property tests of the resistance-call rules on random hit tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metacohort.operators import hits

SCHEMA = (
    "sample string, query string, target string, pident double, length long, mismatch long, gapopen long, "
    "qstart long, qend long, sstart long, send long, evalue double, bitscore double, hit_rank long"
)
TARGETS = ["CARD:1", "CARD:2_snp_A1B", "CARD_WT:1", "UR_000000042", "UR_000000007", "CARD:3"]


def expected_calls(rows, window=0.01, n=10):
    """The rules, stated directly: first n distinct hits per query in rank order."""
    by_query = {}
    for r in sorted(set(rows), key=lambda r: r[13]):
        by_query.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for key, hs in by_query.items():
        top = hs[:n]
        if not any(h[2].startswith("CARD:") for h in top):
            continue
        first = top[0]
        if first[2].startswith("CARD:"):
            out[key] = first[13]
        elif first[2].startswith("CARD_WT:"):
            continue
        else:
            keep = 1.0 - window
            for h in top:
                if (h[2].startswith("CARD:") and "_snp_" not in h[2]
                        and h[3] >= first[3] * keep and h[12] >= first[12] * keep):
                    out[key] = h[13]
                    break
    return out


hit = st.tuples(
    st.sampled_from(["s1", "s10"]), st.sampled_from(["k_1", "k_2", "q"]), st.sampled_from(TARGETS),
    st.sampled_from([100.0, 99.5, 99.0, 98.9, 80.0]), st.sampled_from([200.0, 198.0, 197.9, 150.0]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(hit, min_size=1, max_size=40), st.booleans())
def test_calls_follow_the_rules(spark, hits_list, duplicate):
    rows, rank = [], {}
    for s, q, t, p, b in hits_list:
        rank[s] = rank.get(s, 0) + 1
        rows.append((s, q, t, p, 100, 0, 0, 1, 100, 1, 100, 0.0, b, rank[s]))
    if duplicate:
        rows += rows[: len(rows) // 2]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.sample, r.query): r.hit_rank for r in hits.called_hits(hits.top_hits(df)).collect()}
    assert got == expected_calls(rows)
    spread = {(r.sample, r.query): r.hit_rank for r in hits.called_hits(hits.top_hits(df.repartition(7))).collect()}
    assert spread == got
    wider = {(r.sample, r.query) for r in hits.called_hits(hits.top_hits(df), window=0.05).collect()}
    assert set(got) <= wider
