"""Reference SQL (DuckDB dialect) stating what the contig-level jobs return.

Depth and coverage are computed position by position, components by
recursive reachability and placements from every k-mer diagonal: slow,
literal statements of the definitions.
"""

from metacohort.plans.reads_sql import READS_CTE
from metacohort.plans.resistance_sql import ABUNDANCE_CTE

SPAN = r"CAST(coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS BIGINT)"

COVERAGE_CTE = rf"""
ctg AS (SELECT DISTINCT sample, contig, length(seq) AS L FROM contigs),
win AS (SELECT *, CASE WHEN L > 150 THEN 76 ELSE 1 END AS a, CASE WHEN L > 150 THEN L - 75 ELSE L END AS b FROM ctg),
arecs AS (SELECT DISTINCT * FROM alignments WHERE ref_set = 'assembly' AND (flag & 2308) = 0),
iv AS (SELECT sample, target AS contig, pos AS s, pos + {SPAN} - 1 AS e FROM arecs),
depth AS (
  SELECT w.sample, w.contig, p.p, count(iv.s) AS d
  FROM win w CROSS JOIN LATERAL range(w.a, w.b + 1) p(p)
  LEFT JOIN iv ON iv.sample = w.sample AND iv.contig = w.contig AND iv.s <= p.p AND iv.e >= p.p
  GROUP BY ALL
),
dsum AS (SELECT sample, contig, count(*) AS W, sum(d) AS s1, sum(d * d) AS s2 FROM depth GROUP BY ALL),
coverage AS (
  SELECT w.sample, w.contig, CAST(w.L AS BIGINT) AS contig_len, s.s1 / s.W AS mean_depth,
         CAST(s.W * s.s2 - s.s1 * s.s1 AS DOUBLE) / CAST(s.W * s.W AS DOUBLE) AS var_depth
  FROM win w JOIN dsum s USING (sample, contig)
)"""

INGEST_CONTIGS_SQL = r"""
SELECT DISTINCT sample, contig, CAST(length(seq) AS BIGINT) AS seq_len,
  CAST(nullif(regexp_extract(header, 'len=(\d+)', 1), '') AS BIGINT) AS header_len,
  CAST(nullif(regexp_extract(header, 'multi=([0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)', 1), '') AS DOUBLE) AS multi,
  seq
FROM contigs WHERE regexp_full_match(seq, '[ACGTN]*')
"""

INGEST_ALIGNMENTS_SQL = rf"""
SELECT *, CAST(CASE WHEN (flag & 64) = 64 THEN 1 WHEN (flag & 128) = 128 THEN 2 END AS INTEGER) AS mate,
  (flag & 4) = 0 AS is_mapped, (flag & 2304) = 0 AS is_primary,
  CASE WHEN cigar <> '*' THEN {SPAN} END AS ref_span
FROM (SELECT DISTINCT * FROM alignments)
"""

CONTIG_STATS_SQL = r"""
WITH l AS (SELECT sample, length(seq) AS len FROM contigs WHERE length(seq) >= 300),
agg AS (SELECT sample, count(*) AS n, sum(len) AS tot, max(len) AS mx FROM l GROUP BY sample),
r AS (SELECT sample, len, sum(len) OVER (PARTITION BY sample ORDER BY len DESC ROWS UNBOUNDED PRECEDING) AS cum FROM l)
SELECT a.sample, a.n AS n_contigs, CAST(a.tot AS BIGINT) AS total_length, CAST(a.mx AS BIGINT) AS longest,
       CAST(a.tot // a.n AS BIGINT) AS average,
       (SELECT CAST(max(len) AS BIGINT) FROM r WHERE r.sample = a.sample AND r.cum * 2 >= a.tot) AS n50
FROM agg a
"""

MAPPED_READ_COUNT_SQL = r"""
SELECT sample, count(*) AS mapped FROM (SELECT DISTINCT * FROM alignments WHERE ref_set = 'assembly' AND (flag & 4) = 0)
GROUP BY sample
"""

CONTIG_COVERAGE_SQL = "WITH" + COVERAGE_CTE + "\nSELECT * FROM coverage"

GRAPH_CTE = r"""
gctg AS (
  SELECT DISTINCT sample, contig, seq, CAST(regexp_extract(contig, '^k(\d+)', 1) AS INTEGER) AS o
  FROM contigs WHERE regexp_extract(contig, '^k(\d+)', 1) <> ''
),
ends AS (
  SELECT sample, contig, o, '+' AS strand, left(seq, o) AS head, right(seq, o) AS tail FROM gctg WHERE length(seq) >= o
  UNION ALL
  SELECT sample, contig, o, '-', reverse(translate(right(seq, o), 'ACGTNacgtn', 'TGCANtgcan')),
         reverse(translate(left(seq, o), 'ACGTNacgtn', 'TGCANtgcan')) FROM gctg WHERE length(seq) >= o
),
graph AS (
  SELECT DISTINCT a.sample, a.contig AS src, a.strand AS src_strand, b.contig AS dst, b.strand AS dst_strand
  FROM ends a JOIN ends b ON a.sample = b.sample AND a.o = b.o AND a.tail = b.head
)"""

CONTIG_OVERLAP_GRAPH_SQL = "WITH" + GRAPH_CTE + "\nSELECT * FROM graph"

CONTIG_GRAPH_COMPONENTS_SQL = "WITH" + GRAPH_CTE + r""",
nodes AS (SELECT DISTINCT sample, contig FROM contigs),
edges AS (SELECT sample, src AS u, dst AS v FROM graph UNION SELECT sample, dst, src FROM graph),
reach AS (
  WITH RECURSIVE r(sample, node, other) AS (
    SELECT sample, contig, contig FROM nodes
    UNION
    SELECT r.sample, r.node, e.v FROM r JOIN edges e ON e.sample = r.sample AND e.u = r.other
  ) SELECT * FROM r
)
SELECT sample, node AS contig, min(other) AS component, count(DISTINCT other) AS size FROM reach GROUP BY sample, node
"""

ARG_MAPPING_CTE = rf"""
crecs AS (SELECT DISTINCT * FROM alignments WHERE ref_set = 'catalogue' AND (flag & 2308) = 0),
cr AS (
  SELECT sample, CASE WHEN starts_with(target, 'ARO:') THEN substr(target, 5) ELSE target END AS aro_id,
         pos, pos + {SPAN} - 1 AS e, mapq FROM crecs
),
per_gene AS (SELECT sample, aro_id, count(*) AS mapped_reads, avg(mapq) AS mean_mapq FROM cr GROUP BY ALL),
covered AS (
  SELECT cr.sample, cr.aro_id, count(DISTINCT p.p) AS covered
  FROM cr JOIN catalogue k ON k.aro_id = cr.aro_id
  CROSS JOIN LATERAL range(greatest(cr.pos, 1), least(cr.e, k.ref_length) + 1) p(p)
  GROUP BY ALL
),
argmap AS (
  SELECT g.sample, g.aro_id, g.mapped_reads,
         CASE WHEN k.ref_length IS NOT NULL THEN coalesce(c.covered, 0) END AS covered_bases, k.ref_length,
         CASE WHEN k.ref_length IS NOT NULL THEN coalesce(c.covered, 0) END / k.ref_length * 100.0 AS percent_covered,
         g.mean_mapq
  FROM per_gene g LEFT JOIN catalogue k ON k.aro_id = g.aro_id
  LEFT JOIN covered c ON c.sample = g.sample AND c.aro_id = g.aro_id
)"""

ARG_READ_MAPPING_SQL = "WITH" + ARG_MAPPING_CTE + "\nSELECT * FROM argmap"

READ_ARG_SUMMARY_SQL = "WITH" + ARG_MAPPING_CTE + r"""
SELECT m.sample, m.aro_id AS aro_accession, k.ARO_name AS aro_term, m.mapped_reads AS all_mapped_reads,
       m.percent_covered AS average_percent_coverage, m.covered_bases AS average_length_coverage,
       m.ref_length AS reference_length, m.mean_mapq AS average_mapq, k.gene_family AS amr_gene_family,
       k.classes AS drug_class, k.resistance_mechanism
FROM argmap m LEFT JOIN catalogue k ON k.aro_id = m.aro_id
WHERE m.percent_covered > 15
"""

ARG_LOAD_PER_MILLION_READS_SQL = "WITH" + READS_CTE + "," + ABUNDANCE_CTE[1:] + r""",
samples AS (SELECT DISTINCT sample FROM read_pairs),
per_sample AS (SELECT sample, count(*) AS n_calls, count(DISTINCT contig) AS n_arg_contigs FROM calls GROUP BY sample)
SELECT s.sample, coalesce(p.n_calls, 0) AS n_calls, coalesce(p.n_arg_contigs, 0) AS n_arg_contigs,
       coalesce(c.U, 0) AS clean_reads,
       CASE WHEN coalesce(c.U, 0) > 0 THEN coalesce(p.n_calls, 0) / c.U * 1000000.0 END AS calls_per_million
FROM samples s LEFT JOIN per_sample p USING (sample) LEFT JOIN clean_s c USING (sample)
"""

ARG_CONTIG_DEPTH_SQL = "WITH" + ABUNDANCE_CTE + "," + COVERAGE_CTE + r"""
SELECT cc.sample, cc.drug_class, count(*) AS calls, sum(coalesce(cv.mean_depth, 0.0)) AS depth_sum
FROM call_classes cc LEFT JOIN coverage cv ON cv.sample = cc.sample AND cv.contig = cc.contig
GROUP BY cc.sample, cc.drug_class
"""

MAP_READS_TO_CONTIGS_SQL = "WITH" + READS_CTE + r""",
mates AS (SELECT sample, read_id, 1 AS mate, seq1 AS seq FROM clean UNION ALL SELECT sample, read_id, 2, seq2 FROM clean),
om AS (
  SELECT sample, read_id, mate, '+' AS strand, seq AS s FROM mates
  UNION ALL SELECT sample, read_id, mate, '-', reverse(translate(seq, 'ACGTN', 'TGCAN')) FROM mates
),
rk AS (
  SELECT sample, read_id, mate, strand, i, substr(s, i + 1, 21) AS kmer
  FROM om CROSS JOIN LATERAL range(0, length(s) - 20) t(i) WHERE NOT contains(substr(s, i + 1, 21), 'N')
),
ck AS (
  SELECT c.sample, c.contig, i AS cpos, substr(c.seq, i + 1, 21) AS kmer
  FROM (SELECT DISTINCT sample, contig, seq FROM contigs) c CROSS JOIN LATERAL range(0, length(c.seq) - 20) t(i)
  WHERE NOT contains(substr(c.seq, i + 1, 21), 'N')
),
diag AS (
  SELECT rk.sample, rk.read_id, rk.mate, ck.contig, rk.strand, ck.cpos - rk.i AS "offset", count(*) AS sc
  FROM rk JOIN ck ON rk.sample = ck.sample AND rk.kmer = ck.kmer GROUP BY ALL
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample, read_id, mate ORDER BY sc DESC, contig, strand, "offset") AS rn FROM diag
  ) WHERE rn = 1
)
SELECT m.sample, m.read_id, CAST(m.mate AS INTEGER) AS mate,
       CASE WHEN b.sc >= 2 THEN b.contig END AS contig, CASE WHEN b.sc >= 2 THEN b.strand END AS strand,
       CASE WHEN b.sc >= 2 THEN b."offset" + 1 END AS pos, coalesce(b.sc, 0) AS shared_kmers
FROM mates m LEFT JOIN best b USING (sample, read_id, mate)
"""
