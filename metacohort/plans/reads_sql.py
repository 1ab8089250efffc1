"""Reference SQL (DuckDB dialect) stating what the read-level jobs return."""

READS_CTE = r"""
valid AS (
  SELECT DISTINCT sample, read_id, seq1, qual1, seq2, qual2 FROM read_pairs
  WHERE length(seq1) = length(qual1) AND length(seq2) = length(qual2)
    AND regexp_full_match(seq1, '[ACGTN]*') AND regexp_full_match(seq2, '[ACGTN]*')
    AND regexp_full_match(qual1, '[!-J]*') AND regexp_full_match(qual2, '[!-J]*')
),
cut AS (
  SELECT *,
    CASE WHEN strpos(seq1, 'CTGTCTCTTATACACATCT') > 0 THEN strpos(seq1, 'CTGTCTCTTATACACATCT') - 1
         ELSE length(seq1) - coalesce((SELECT max(k) FROM range(4, 19) r(k)
                                        WHERE ends_with(seq1, left('CTGTCTCTTATACACATCT', CAST(k AS INTEGER)))), 0) END AS c1,
    CASE WHEN strpos(seq2, 'CTGTCTCTTATACACATCT') > 0 THEN strpos(seq2, 'CTGTCTCTTATACACATCT') - 1
         ELSE length(seq2) - coalesce((SELECT max(k) FROM range(4, 19) r(k)
                                        WHERE ends_with(seq2, left('CTGTCTCTTATACACATCT', CAST(k AS INTEGER)))), 0) END AS c2
  FROM valid
),
trimmed AS (
  SELECT sample, read_id, left(seq1, c1) AS seq1, left(qual1, c1) AS qual1, left(seq2, c2) AS seq2, left(qual2, c2) AS qual2
  FROM cut
),
kept AS (
  SELECT * FROM trimmed
  WHERE length(seq1) >= 30 AND length(seq2) >= 30
    AND length(regexp_replace(qual1, '[^!-4]', '', 'g')) * 100 <= length(seq1) * 40
    AND length(regexp_replace(qual2, '[^!-4]', '', 'g')) * 100 <= length(seq2) * 40
    AND length(seq1) - length(replace(seq1, 'N', '')) <= 5
    AND length(seq2) - length(replace(seq2, 'N', '')) <= 5
),
free AS (
  SELECT sample, read_id FROM alignments WHERE ref_set = 'human'
  GROUP BY sample, read_id
  HAVING bool_or((flag & 77) = 77 AND (flag & 3584) = 0) AND bool_or((flag & 141) = 141 AND (flag & 3584) = 0)
),
clean AS (SELECT k.* FROM kept k SEMI JOIN free f ON f.sample = k.sample AND f.read_id = k.read_id),
before_s AS (
  SELECT sample, 2 * count(*) AS reads_before, sum(length(seq1) + length(seq2)) AS bases_before,
         sum(length(regexp_replace(qual1, '[^?-J]', '', 'g')) + length(regexp_replace(qual2, '[^?-J]', '', 'g'))) AS q30_before
  FROM valid GROUP BY sample
),
after_s AS (
  SELECT sample, 2 * count(*) AS reads_after, sum(length(seq1) + length(seq2)) AS bases_after,
         sum(length(regexp_replace(qual1, '[^?-J]', '', 'g')) + length(regexp_replace(qual2, '[^?-J]', '', 'g'))) AS q30_after
  FROM kept GROUP BY sample
),
clean_s AS (SELECT sample, 2 * count(*) AS U FROM clean GROUP BY sample)"""

INGEST_READ_PAIRS_SQL = "WITH" + READS_CTE + "\nSELECT * FROM valid"
TRIM_ADAPTERS_SQL = "WITH" + READS_CTE + "\nSELECT * FROM trimmed"
FILTER_READ_PAIRS_SQL = "WITH" + READS_CTE + "\nSELECT * FROM kept"
HOST_FREE_PAIRS_SQL = "WITH" + READS_CTE + "\nSELECT * FROM free"
CLEAN_READS_EXPORT_SQL = "WITH" + READS_CTE + "\nSELECT * FROM clean"

READ_STATS_SQL = "WITH" + READS_CTE + r"""
SELECT b.sample, b.reads_before, b.bases_before,
       CASE WHEN b.bases_before > 0 THEN b.q30_before / b.bases_before END AS q30_rate_before,
       coalesce(a.reads_after, 0) AS reads_after, coalesce(a.bases_after, 0) AS bases_after,
       CASE WHEN a.bases_after > 0 THEN a.q30_after / a.bases_after END AS q30_rate_after,
       coalesce(a.reads_after, 0) / b.reads_before AS pass_rate
FROM before_s b LEFT JOIN after_s a USING (sample)
"""

QUALITY_SUMMARY_SQL = "WITH" + READS_CTE + r""",
funnel AS (
  SELECT s.sample, coalesce(b.reads_before, 0) AS B, coalesce(a.reads_after, 0) AS A, coalesce(c.U, 0) AS U,
         coalesce(a.bases_after, 0) AS bp, a.q30_after AS q30
  FROM (SELECT DISTINCT sample FROM read_pairs) s
  LEFT JOIN before_s b USING (sample) LEFT JOIN after_s a USING (sample) LEFT JOIN clean_s c USING (sample)
)
SELECT sample, B AS n_reads, A AS n_reads_after_qc,
  CAST(printf('%.2f', (1 - A / nullif(B, 0)) * 100) AS DOUBLE) AS pct_filtered_by_quality,
  bp AS bp_after_qc,
  CAST(printf('%.2f', 100 * (q30 / nullif(bp, 0))) AS DOUBLE) AS pct_q30_after_qc,
  A - U AS n_human_reads,
  CAST(printf('%.2f', (A - U) / nullif(A, 0) * 100) AS DOUBLE) AS pct_human,
  U AS n_reads_after_filtering,
  CAST(printf('%.2f', (1 - U / nullif(B, 0)) * 100) AS DOUBLE) AS pct_filtered_total
FROM funnel
"""

OVERREPRESENTED_SEQUENCES_SQL = "WITH" + READS_CTE + r""",
mates AS (
  SELECT sample, 1 AS mate, seq1 AS sequence FROM valid UNION ALL SELECT sample, 2, seq2 FROM valid
),
totals AS (SELECT sample, mate, count(*) AS reads FROM mates GROUP BY ALL),
counts AS (SELECT sample, mate, sequence, count(*) AS count FROM mates WHERE sequence <> '' GROUP BY ALL)
SELECT c.sample, CAST(c.mate AS INTEGER) AS mate, c.sequence, c.count, c.count / t.reads * 100.0 AS percent
FROM counts c JOIN totals t USING (sample, mate)
WHERE c.count >= 2 AND c.count * 1000 > t.reads
"""

READ_QUALITY_PROFILES_SQL = "WITH" + READS_CTE + r""",
mates AS (
  SELECT sample, 1 AS mate, seq1 AS seq, qual1 AS qual FROM valid UNION ALL SELECT sample, 2, seq2, qual2 FROM valid
),
totals AS (SELECT sample, mate, count(*) AS reads FROM mates GROUP BY ALL),
bases AS (
  SELECT sample, mate, p AS position, ascii(substr(qual, p, 1)) - 33 AS q, substr(seq, p, 1) = 'N' AS is_n
  FROM mates, range(1, length(seq) + 1) r(p)
),
per_pos AS (
  SELECT sample, mate, position, count(*) AS n_bases, sum(q) AS qsum, count_if(is_n) AS n_n FROM bases GROUP BY ALL
),
starts AS (
  SELECT sample, mate, strpos(seq, 'CTGTCTCTTATACACATCT') AS a FROM mates WHERE strpos(seq, 'CTGTCTCTTATACACATCT') > 0
)
SELECT p.sample, CAST(p.mate AS INTEGER) AS mate, CAST(p.position AS INTEGER) AS position, p.n_bases,
       p.qsum / p.n_bases AS mean_quality, p.n_n / p.n_bases AS n_share,
       (SELECT count(*) FROM starts s WHERE s.sample = p.sample AND s.mate = p.mate AND s.a <= p.position)
         / t.reads * 100.0 AS adapter_pct
FROM per_pos p JOIN totals t USING (sample, mate)
"""

READ_MEAN_QUALITY_HISTOGRAM_SQL = "WITH" + READS_CTE + r""",
mates AS (SELECT sample, 1 AS mate, qual1 AS qual FROM valid UNION ALL SELECT sample, 2, qual2 FROM valid),
per_read AS (
  SELECT sample, mate,
         CAST(floor(list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)) / length(qual)) AS INTEGER) AS mean_quality
  FROM mates WHERE length(qual) > 0
)
SELECT sample, CAST(mate AS INTEGER) AS mate, mean_quality, count(*) AS reads FROM per_read GROUP BY ALL
"""
