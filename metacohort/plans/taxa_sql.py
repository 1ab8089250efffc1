"""Reference SQL (DuckDB dialect) stating what the taxonomy jobs return."""

from metacohort.plans.resistance_sql import ABUNDANCE_CTE, CALL_ARGS_SQL

TAXA_CTE = r"""
tx AS (SELECT DISTINCT taxid, parent, rank, name FROM taxonomy),
lin AS (
  WITH RECURSIVE down(taxid, path) AS (
    SELECT taxid, [taxid] FROM tx WHERE taxid = 1
    UNION ALL
    SELECT t.taxid, list_append(d.path, t.taxid) FROM tx t JOIN down d ON t.parent = d.taxid WHERE t.taxid <> 1
  ) SELECT * FROM down
),
nodes AS (SELECT taxid, unnest(path) AS anc, unnest(generate_series(1, len(path))) AS i FROM lin),
featlong AS (
  SELECT n.taxid, t.rank, arg_max(t.taxid, n.i) AS anc_id, arg_max(t.name, n.i) AS anc_name
  FROM nodes n JOIN tx t ON t.taxid = n.anc
  WHERE t.rank IN ('species', 'genus', 'family', 'order', 'class', 'phylum')
  GROUP BY n.taxid, t.rank
),
virus AS (
  SELECT n.taxid, bool_or(t.rank = 'superkingdom' AND t.name = 'Viruses') AS is_virus
  FROM nodes n JOIN tx t ON t.taxid = n.anc GROUP BY n.taxid
),
ranks AS (SELECT unnest(['species', 'genus', 'family', 'order', 'class', 'phylum']) AS rank)"""


def _abundance(kind: str) -> str:
    return "WITH" + TAXA_CTE + rf""",
calls AS (SELECT DISTINCT * FROM taxon_calls WHERE seq_kind = '{kind}'),
rows AS (
  SELECT c.sample, r.rank,
    CASE WHEN c.status = 'C' AND v.is_virus = false THEN fl.anc_id END AS taxon_id,
    CASE WHEN c.status <> 'C' OR v.is_virus IS NULL THEN 'unclassified'
         WHEN v.is_virus THEN 'Viruses'
         WHEN fl.anc_id IS NULL THEN 'cannot be assigned to a (non-viral) ' || r.rank
         ELSE fl.anc_name END AS taxon_name
  FROM calls c CROSS JOIN ranks r
  LEFT JOIN virus v ON v.taxid = c.taxid
  LEFT JOIN featlong fl ON fl.taxid = c.taxid AND fl.rank = r.rank
),
totals AS (SELECT sample, count(*) AS total FROM calls GROUP BY sample),
abundance AS (
  SELECT r.sample, r.rank, r.taxon_id, r.taxon_name, count(*) AS reads, count(*) / t.total * 100.0 AS percent
  FROM rows r JOIN totals t USING (sample)
  GROUP BY r.sample, r.rank, r.taxon_id, r.taxon_name, t.total
)"""


TAXONOMY_LINEAGE_SQL = "WITH" + TAXA_CTE + r""",
per_node AS (
  SELECT n.taxid,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'phylum') AS phylum_id,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'class') AS class_id,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'order') AS order_id,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'family') AS family_id,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'genus') AS genus_id,
    arg_max(n.anc, n.i) FILTER (WHERE t.rank = 'species') AS species_id
  FROM nodes n JOIN tx t ON t.taxid = n.anc GROUP BY n.taxid
)
SELECT x.taxid, l.path AS lineage, CAST(len(l.path) - 1 AS INTEGER) AS depth,
       p.phylum_id, p.class_id, p.order_id, p.family_id, p.genus_id, p.species_id
FROM (SELECT DISTINCT taxid FROM tx) x LEFT JOIN lin l USING (taxid) LEFT JOIN per_node p USING (taxid)
"""

READ_TAXON_ABUNDANCE_SQL = _abundance("read") + "\nSELECT * FROM abundance"
CONTIG_TAXON_ABUNDANCE_SQL = _abundance("contig") + "\nSELECT * FROM abundance"

READ_LINEAGE_COUNTS_SQL = "WITH" + TAXA_CTE + r""",
calls AS (SELECT DISTINCT * FROM taxon_calls WHERE seq_kind = 'read'),
names AS (
  SELECT n.taxid, coalesce(list(t.name ORDER BY n.i) FILTER (WHERE n.anc <> 1), []) AS lineage
  FROM nodes n JOIN tx t ON t.taxid = n.anc GROUP BY n.taxid
)
SELECT c.sample, CASE WHEN c.status = 'C' THEN nm.lineage END AS lineage, count(*) AS reads
FROM calls c LEFT JOIN names nm ON nm.taxid = c.taxid
GROUP BY ALL
"""

SAMPLE_SPECIES_DIVERSITY_SQL = _abundance("read") + r""",
sp AS (SELECT sample, reads, reads / sum(reads) OVER (PARTITION BY sample) AS p FROM abundance
       WHERE rank = 'species' AND taxon_id IS NOT NULL)
SELECT sample, count(*) AS richness, -sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson FROM sp GROUP BY sample
"""

TAXON_PREVALENCE_SQL = _abundance("read") + r"""
SELECT rank, taxon_id, any_value(taxon_name) AS taxon_name, count(DISTINCT sample) AS n_samples,
       sum(reads) AS reads, sum(percent) / (SELECT count(DISTINCT sample) FROM read_pairs) AS mean_percent
FROM abundance WHERE taxon_id IS NOT NULL GROUP BY rank, taxon_id
"""

RESISTANCE_BY_TAXON_ROLLUP_SQL = "WITH" + ABUNDANCE_CTE + "," + TAXA_CTE + r""",
ccalls AS (SELECT DISTINCT sample, seq_id AS contig, taxid FROM taxon_calls WHERE seq_kind = 'contig' AND status = 'C'),
items AS (
  SELECT d.sample, d.contig, d.drug_class, d.hits, c.taxid
  FROM dca d JOIN ccalls c USING (sample, contig) WHERE d.drug_class IS NOT NULL
)
SELECT fl.rank, fl.anc_id AS taxon_id, any_value(fl.anc_name) AS taxon_name, i.drug_class,
       count(DISTINCT i.sample) AS n_samples, count(DISTINCT (i.sample, i.contig)) AS n_contigs, sum(i.hits) AS hits
FROM items i JOIN featlong fl ON fl.taxid = i.taxid
GROUP BY fl.rank, fl.anc_id, i.drug_class
"""

SAMPLE_DISTANCES_SQL = f"""
WITH weights AS (
  SELECT sample, 'species' AS kind, taxon_id::VARCHAR AS feature, reads AS weight
  FROM ({READ_TAXON_ABUNDANCE_SQL}) WHERE rank = 'species' AND taxon_id IS NOT NULL
  UNION ALL
  SELECT sample, 'resistance', ARO_ID, count(*) FROM ({CALL_ARGS_SQL}) GROUP BY ALL
),
shares AS (SELECT sample, kind, feature, weight / sum(weight) OVER (PARTITION BY sample, kind) AS share FROM weights),
samples AS (SELECT sample FROM taxon_calls UNION SELECT sample FROM protein_hits),
pairs AS (
  SELECT a.sample AS sample_a, b.sample AS sample_b, kind,
    1 - coalesce((SELECT sum(least(x.share, y.share)) FROM shares x JOIN shares y USING (kind, feature)
      WHERE x.sample = a.sample AND y.sample = b.sample AND x.kind = k.kind), 0) AS distance
  FROM samples a JOIN samples b ON a.sample < b.sample, (VALUES ('species'), ('resistance')) k(kind)
  WHERE EXISTS (FROM shares s WHERE s.sample = a.sample AND s.kind = k.kind)
    AND EXISTS (FROM shares s WHERE s.sample = b.sample AND s.kind = k.kind)
)
SELECT a.sample AS sample_a, b.sample AS sample_b, round(s.distance, 6) AS species_distance, round(r.distance, 6) AS resistance_distance
FROM samples a JOIN samples b ON a.sample < b.sample
LEFT JOIN pairs s ON s.sample_a = a.sample AND s.sample_b = b.sample AND s.kind = 'species'
LEFT JOIN pairs r ON r.sample_a = a.sample AND r.sample_b = b.sample AND r.kind = 'resistance'
"""
