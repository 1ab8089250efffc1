"""Reference SQL (DuckDB dialect) stating what the bin jobs return."""

from metacohort.plans.reads_sql import READS_CTE

BINS_CTE = r"""
lines AS (
  SELECT sample, binner, file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS line FROM bin_lines
),
membership AS (
  SELECT DISTINCT sample, binner, line AS contig, 'metabat_bin_' || regexp_extract(file_name, '^bin\.(.+)$', 1) AS bin
  FROM lines WHERE binner = 'metabat' AND line <> '' AND regexp_extract(file_name, '^bin\.(.+)$', 1) <> ''
  UNION
  SELECT DISTINCT sample, binner, string_split_regex(line, '\s+')[1],
         regexp_replace(string_split_regex(line, '\s+')[-1], 'len=\d+,', 'metacoag_', 'g')
  FROM lines WHERE binner = 'metacoag' AND line <> '' AND len(string_split_regex(line, '\s+')) >= 2
    AND regexp_matches(string_split_regex(line, '\s+')[-1], 'len=\d+,')
),
s AS (SELECT DISTINCT sample, bin, bin_score, contigs FROM bin_scores),
q AS (
  SELECT DISTINCT sample,
    CASE WHEN strpos(Name, '.fa') > 0 THEN substr(Name, 1, strpos(Name, '.fa') - 1) || substr(Name, strpos(Name, '.fa') + 3)
         ELSE Name END AS bin,
    Completeness AS completeness, Contamination AS contamination, Genome_Size AS genome_size,
    Contig_N50 AS contig_n50, GC_Content AS gc_content
  FROM bin_quality
),
t AS (SELECT sample, user_genome AS bin, classification, closest_genome_reference FROM (SELECT DISTINCT * FROM bin_taxonomy)),
summary AS (
  SELECT coalesce(sq.sample, t.sample) AS sample, coalesce(sq.bin, t.bin) AS bin, sq.completeness, sq.contamination,
         sq.bin_score, sq.contigs, sq.genome_size, sq.contig_n50, sq.gc_content, t.classification, t.closest_genome_reference
  FROM (
    SELECT coalesce(s.sample, q.sample) AS sample, coalesce(s.bin, q.bin) AS bin, q.completeness, q.contamination,
           s.bin_score, s.contigs, q.genome_size, q.contig_n50, q.gc_content
    FROM s FULL OUTER JOIN q ON s.sample = q.sample AND s.bin = q.bin
  ) sq FULL OUTER JOIN t ON sq.sample = t.sample AND sq.bin = t.bin
),
mags AS (
  SELECT sample, bin AS MAG, completeness, contamination, bin_score, contigs, genome_size, contig_n50, gc_content,
         classification, closest_genome_reference
  FROM summary WHERE completeness >= 50 AND contamination <= 30
)"""

BIN_MEMBERSHIP_SQL = "WITH" + BINS_CTE + "\nSELECT * FROM membership"
BIN_SUMMARY_SQL = "WITH" + BINS_CTE + "\nSELECT * FROM summary"
SELECT_MAGS_SQL = "WITH" + BINS_CTE + "\nSELECT * FROM mags"

MAG_TAXONOMY_RANKS_SQL = "WITH" + BINS_CTE + r""",
pieces AS (
  SELECT sample, MAG, CASE WHEN classification <> 'N/A' THEN string_split(classification, ';') END AS p FROM mags
)
SELECT sample, MAG,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'd__'))[1], 4), '') AS domain,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'p__'))[1], 4), '') AS phylum,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'c__'))[1], 4), '') AS class,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'o__'))[1], 4), '') AS "order",
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'f__'))[1], 4), '') AS family,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 'g__'))[1], 4), '') AS genus,
  nullif(substr(list_filter(p, lambda x: starts_with(x, 's__'))[1], 4), '') AS species
FROM pieces
"""

BINNER_AGREEMENT_SQL = "WITH" + BINS_CTE + r""",
m AS (SELECT DISTINCT sample, binner, bin, contig FROM membership),
sizes AS (SELECT sample, binner, bin, count(*) AS n FROM m GROUP BY ALL),
lens AS (SELECT DISTINCT sample, contig, length(seq) AS length FROM contigs),
pairs AS (
  SELECT a.sample, a.bin AS metabat_bin, b.bin AS metacoag_bin, count(*) AS shared_contigs,
         CAST(coalesce(sum(l.length), 0) AS BIGINT) AS shared_bases
  FROM m a JOIN m b ON a.sample = b.sample AND a.contig = b.contig AND a.binner = 'metabat' AND b.binner = 'metacoag'
  LEFT JOIN lens l ON l.sample = a.sample AND l.contig = a.contig
  GROUP BY ALL
)
SELECT p.sample, p.metabat_bin, p.metacoag_bin, p.shared_contigs, p.shared_bases,
       p.shared_contigs / (sa.n + sb.n - p.shared_contigs) AS jaccard
FROM pairs p
JOIN sizes sa ON sa.sample = p.sample AND sa.binner = 'metabat' AND sa.bin = p.metabat_bin
JOIN sizes sb ON sb.sample = p.sample AND sb.binner = 'metacoag' AND sb.bin = p.metacoag_bin
"""

ASSEMBLY_SUMMARY_SQL = "WITH" + READS_CTE + "," + BINS_CTE + r""",
samples AS (SELECT DISTINCT sample FROM read_pairs),
l AS (SELECT sample, length(seq) AS len FROM contigs WHERE length(seq) >= 300),
agg AS (SELECT sample, count(*) AS n, sum(len) AS tot, max(len) AS mx FROM l GROUP BY sample),
r AS (SELECT sample, len, sum(len) OVER (PARTITION BY sample ORDER BY len DESC ROWS UNBOUNDED PRECEDING) AS cum FROM l),
n50 AS (SELECT r.sample, max(r.len) AS n50 FROM r JOIN agg a USING (sample) WHERE r.cum * 2 >= a.tot GROUP BY r.sample),
mapped AS (SELECT sample, count(*) AS mapped FROM (SELECT DISTINCT * FROM alignments WHERE ref_set = 'assembly' AND (flag & 4) = 0) GROUP BY sample),
nb AS (SELECT sample, count(*) AS n_bins FROM summary GROUP BY sample),
nm AS (SELECT sample, count(*) AS n_mags FROM mags GROUP BY sample)
SELECT s.sample, coalesce(c.U, 0) AS n_reads_after_filtering, coalesce(a.n, 0) AS n_contigs,
       CAST(coalesce(a.tot, 0) AS BIGINT) AS assembly_size, coalesce(m.mapped, 0) AS n_assembled_reads,
       CAST(printf('%.2f', coalesce(m.mapped, 0) / nullif(coalesce(c.U, 0), 0) * 100.0) AS DOUBLE) AS pct_assembled_reads,
       CAST(a.mx AS BIGINT) AS longest_contig, CAST(a.tot // a.n AS BIGINT) AS average_contig_size,
       CAST(n50.n50 AS BIGINT) AS n50, coalesce(nb.n_bins, 0) AS n_bins, coalesce(nm.n_mags, 0) AS n_mags
FROM samples s LEFT JOIN clean_s c USING (sample) LEFT JOIN agg a USING (sample) LEFT JOIN n50 USING (sample)
LEFT JOIN mapped m USING (sample) LEFT JOIN nb USING (sample) LEFT JOIN nm USING (sample)
"""

BIN_TAXONOMY_REPORT_SQL = """
SELECT DISTINCT sample, user_genome AS bin, classification, closest_genome_reference, closest_genome_reference_radius,
       closest_genome_ani, closest_genome_af, classification_method
FROM bin_taxonomy
"""
