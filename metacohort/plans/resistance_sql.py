"""Reference SQL (DuckDB dialect) stating what the resistance jobs return.

Each constant is a whole query over the cohort tables registered under
their own names; tests run it in DuckDB and compare with the Spark job.
They are written for clarity, not speed.
"""

HITS_CTE = r"""
h AS (
  SELECT DISTINCT sample, query, target, pident, length, mismatch, gapopen, qstart, qend, sstart, send,
         evalue, bitscore, hit_rank
  FROM protein_hits
  WHERE sample IS NOT NULL AND query IS NOT NULL AND target IS NOT NULL AND pident IS NOT NULL
    AND length IS NOT NULL AND mismatch IS NOT NULL AND gapopen IS NOT NULL AND qstart IS NOT NULL
    AND qend IS NOT NULL AND sstart IS NOT NULL AND send IS NOT NULL AND evalue IS NOT NULL
    AND bitscore IS NOT NULL AND hit_rank IS NOT NULL
),
top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY sample, query ORDER BY hit_rank) AS INTEGER) AS pos FROM h
  ) WHERE pos <= 10
),
first_hit AS (SELECT sample, query, target AS t1, pident AS p1, bitscore AS b1 FROM top WHERE pos = 1),
cand AS (SELECT DISTINCT sample, query FROM top WHERE starts_with(target, 'CARD:')),
direct AS (
  SELECT t.* EXCLUDE (pos) FROM top t JOIN cand USING (sample, query)
  WHERE t.pos = 1 AND starts_with(t.target, 'CARD:')
),
rescue AS (
  SELECT * EXCLUDE (pos, rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.sample, t.query ORDER BY t.pos) AS rn
    FROM top t JOIN cand USING (sample, query) JOIN first_hit f USING (sample, query)
    WHERE NOT starts_with(f.t1, 'CARD:') AND NOT starts_with(f.t1, 'CARD_WT:')
      AND starts_with(t.target, 'CARD:') AND NOT contains(t.target, '_snp_')
      AND t.pident >= f.p1 * (CAST(1.0 AS DOUBLE) - CAST(0.01 AS DOUBLE))
      AND t.bitscore >= f.b1 * (CAST(1.0 AS DOUBLE) - CAST(0.01 AS DOUBLE))
  ) WHERE rn = 1
),
calls AS (
  SELECT c.sample, c.query,
         CASE WHEN contains(c.query, '_') THEN regexp_extract(c.query, '^(.*)_', 1) ELSE c.query END AS contig,
         c.target, regexp_extract(c.target, 'CARD:([^_]*)', 1) AS ARO_ID,
         c.pident, c.length, c.mismatch, c.gapopen, c.qstart, c.qend, c.sstart, c.send, c.evalue, c.bitscore,
         c.hit_rank, k.ARO_name, k.classes, k.antibiotics, k.gene_family, k.resistance_mechanism, k.ref_length
  FROM (SELECT * FROM direct UNION ALL SELECT * FROM rescue) c
  LEFT JOIN catalogue k ON k.aro_id = regexp_extract(c.target, 'CARD:([^_]*)', 1)
)"""

ABUNDANCE_CTE = HITS_CTE + r""",
vocab AS (
  SELECT DISTINCT 'drug_class' AS kind, v AS value
  FROM (SELECT unnest(string_split(classes, '; ')) AS v FROM catalogue WHERE classes IS NOT NULL) WHERE v <> ''
  UNION
  SELECT DISTINCT 'gene', ARO_name FROM catalogue WHERE ARO_name IS NOT NULL
),
call_classes AS (
  SELECT sample, contig, query, drug_class FROM (
    SELECT a.sample, a.contig, a.query,
           unnest(list_distinct(list_filter(
             list_transform(string_split(a.classes, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
             lambda x: x <> ''))) AS drug_class
    FROM calls a WHERE a.classes IS NOT NULL
  ) WHERE drug_class IN (SELECT value FROM vocab WHERE kind = 'drug_class')
),
n_args AS (SELECT sample, contig, count(*) AS n_args FROM calls GROUP BY sample, contig),
class_hits AS (SELECT sample, contig, drug_class, count(*) AS hits FROM call_classes GROUP BY ALL),
dca AS (
  SELECT n.sample, n.contig, n.n_args, c.drug_class, coalesce(c.hits, 0) AS hits
  FROM n_args n LEFT JOIN class_hits c USING (sample, contig)
),
gene_hits AS (SELECT sample, contig, ARO_name AS gene, count(*) AS hits FROM calls WHERE ARO_name IS NOT NULL GROUP BY ALL),
ga AS (
  SELECT n.sample, n.contig, n.n_args, g.gene, coalesce(g.hits, 0) AS hits
  FROM n_args n LEFT JOIN gene_hits g USING (sample, contig)
),
header_len AS (
  SELECT DISTINCT sample, regexp_extract(header, '^>(\S+)', 1) AS contig,
         CAST(regexp_extract(header, 'len=(\d+)', 1) AS BIGINT) AS contig_len
  FROM contigs
  WHERE regexp_extract(header, '^>(\S+)', 1) <> '' AND regexp_extract(header, 'len=(\d+)', 1) <> ''
),
labels AS (
  SELECT c.sample, c.seq_id AS contig, hl.contig_len, t.rank AS level, t.name AS classification
  FROM (SELECT DISTINCT * FROM taxon_calls WHERE seq_kind = 'contig' AND status <> 'U') c
  JOIN taxonomy t ON t.taxid = c.taxid AND t.rank IN ('species', 'genus')
  LEFT JOIN header_len hl ON hl.sample = c.sample AND hl.contig = c.seq_id
),
matrix AS (
  SELECT l.sample, l.contig, l.contig_len, l.level, l.classification, k.n_args, k.feature_kind, k.feature, k.hits
  FROM labels l JOIN (
    SELECT sample, contig, n_args, 'drug_class' AS feature_kind, drug_class AS feature, hits FROM dca
    UNION ALL
    SELECT sample, contig, n_args, 'gene', gene, hits FROM ga
  ) k USING (sample, contig)
)"""

INGEST_PROTEIN_HITS_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM h"
TOP_HITS_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM top"
CANDIDATE_QUERIES_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM cand"
DIRECT_HITS_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM direct"
RESCUE_HITS_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM rescue"
CALL_ARGS_SQL = "WITH" + HITS_CTE + "\nSELECT * FROM calls"

INGEST_CATALOGUE_SQL = r"""
SELECT aro_id, ARO_name, classes, antibiotics, gene_family, resistance_mechanism, ref_length,
  list_filter(list_transform(string_split(coalesce(classes, ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS class_list,
  list_filter(list_transform(string_split(coalesce(antibiotics, ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS antibiotic_list
FROM catalogue
"""

CATALOGUE_VOCABULARY_SQL = r"""
SELECT DISTINCT kind, value FROM (
  SELECT 'drug_class' AS kind, unnest(string_split(classes, '; ')) AS value FROM catalogue WHERE classes IS NOT NULL
  UNION ALL SELECT 'gene', ARO_name FROM catalogue WHERE ARO_name IS NOT NULL
  UNION ALL SELECT 'antibiotic', unnest(string_split(antibiotics, '; ')) FROM catalogue WHERE antibiotics IS NOT NULL
) WHERE value <> ''
"""

DRUG_CLASS_ABUNDANCE_SQL = "WITH" + ABUNDANCE_CTE + "\nSELECT * FROM dca"
GENE_ABUNDANCE_SQL = "WITH" + ABUNDANCE_CTE + "\nSELECT * FROM ga"
CONTIG_TAXON_LABELS_SQL = "WITH" + ABUNDANCE_CTE + "\nSELECT * FROM labels"
CONTIG_HEADER_LENGTHS_SQL = "WITH" + ABUNDANCE_CTE + "\nSELECT * FROM header_len"
COHORT_RESISTANCE_MATRIX_SQL = "WITH" + ABUNDANCE_CTE + "\nSELECT * FROM matrix"

COHORT_ABUNDANCE_SQL = "WITH" + ABUNDANCE_CTE + r""",
mc AS (SELECT DISTINCT sample, contig, contig_len, level, classification, n_args, feature_kind FROM matrix)
SELECT mc.sample, mc.contig, mc.contig_len, mc.level, mc.classification, mc.n_args, mc.feature_kind,
       v.value AS feature, coalesce(m.hits, 0) AS hits
FROM mc JOIN vocab v ON v.kind = mc.feature_kind
LEFT JOIN matrix m ON m.sample = mc.sample AND m.contig = mc.contig AND m.feature_kind = mc.feature_kind
                  AND m.feature = v.value
"""

COHORT_PRESENT_FEATURES_SQL = "WITH" + ABUNDANCE_CTE + r"""
SELECT DISTINCT feature_kind, feature FROM matrix WHERE hits > 0 AND feature IS NOT NULL
"""

SAMPLE_RESISTANCE_BY_ORGANISM_SQL = "WITH" + ABUNDANCE_CTE + r"""
SELECT sample, level, classification, feature AS drug_class, count(DISTINCT contig) AS n_contigs, sum(hits) AS hits
FROM matrix WHERE feature_kind = 'drug_class' AND feature IS NOT NULL
GROUP BY ALL
"""

DRUG_CLASS_PREVALENCE_SQL = "WITH" + ABUNDANCE_CTE + r"""
SELECT drug_class, count(DISTINCT sample) AS n_samples, count(*) AS n_contigs, sum(hits) AS hits,
       count(DISTINCT sample) / (SELECT count(DISTINCT sample) FROM read_pairs) * 100.0 AS pct_samples
FROM dca WHERE drug_class IS NOT NULL AND hits > 0
GROUP BY drug_class
"""

ARG_GENE_PREVALENCE_SQL = "WITH" + ABUNDANCE_CTE + r"""
SELECT gene, count(DISTINCT sample) AS n_samples, count(*) AS n_contigs, sum(hits) AS hits,
       count(DISTINCT sample) / (SELECT count(DISTINCT sample) FROM read_pairs) * 100.0 AS pct_samples
FROM ga WHERE gene IS NOT NULL AND hits > 0
GROUP BY gene
"""

SAMPLE_RESISTOME_DIVERSITY_SQL = "WITH" + ABUNDANCE_CTE + r""",
pg AS (SELECT sample, gene, sum(hits) AS n FROM ga WHERE gene IS NOT NULL GROUP BY ALL),
pp AS (SELECT sample, gene, n, n / sum(n) OVER (PARTITION BY sample) AS p FROM pg)
SELECT sample, count(*) AS n_genes, sum(n) AS n_calls, -sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson
FROM pp GROUP BY sample
"""
