"""The cohort's tables and their schemas.

Every per-sample table carries ``sample``; contig, gene and bin names repeat
across samples, so every key includes ``sample``.  Tables are Parquet files
``<tables_dir>/<name>.parquet``; reading them through :func:`load` keeps the
declared types, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HIT_FIELDS = (
    ("query", S), ("target", S), ("pident", D), ("length", L), ("mismatch", L), ("gapopen", L),
    ("qstart", L), ("qend", L), ("sstart", L), ("send", L), ("evalue", D), ("bitscore", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "read_pairs": _schema(("sample", S), ("read_id", S), ("seq1", S), ("qual1", S), ("seq2", S), ("qual2", S)),
    "alignments": _schema(
        ("sample", S), ("ref_set", S), ("read_id", S), ("flag", I), ("target", S), ("pos", L), ("mapq", I), ("cigar", S)
    ),
    "contigs": _schema(("sample", S), ("contig", S), ("header", S), ("seq", S)),
    "genes": _schema(
        ("sample", S), ("gene", S), ("contig", S), ("start", L), ("end", L), ("strand", S), ("protein", S), ("marker", S)
    ),
    "protein_hits": _schema(("sample", S), *HIT_FIELDS, ("hit_rank", L)),
    "catalogue": _schema(
        ("aro_id", S), ("ARO_name", S), ("classes", S), ("antibiotics", S), ("gene_family", S),
        ("resistance_mechanism", S), ("ref_length", L),
    ),
    "taxonomy": _schema(("taxid", L), ("parent", L), ("rank", S), ("name", S)),
    "taxon_calls": _schema(("sample", S), ("seq_kind", S), ("status", S), ("seq_id", S), ("taxid", L), ("score", L)),
    "bin_lines": _schema(("sample", S), ("binner", S), ("file_name", S), ("line", S)),
    "bin_scores": _schema(
        ("sample", S), ("bin", S), ("bin_set", S), ("SCG_set", S), ("bin_score", D), ("SCG_completeness", D),
        ("SCG_redundancy", D), ("contigs", L), ("size", L), ("N50", L), ("unique_SCGs", L), ("redundant_SCGs", L),
    ),
    "bin_quality": _schema(
        ("sample", S), ("Name", S), ("Completeness", D), ("Contamination", D), ("Completeness_Model_Used", S),
        ("Translation_Table_Used", L), ("Coding_Density", D), ("Contig_N50", L), ("Average_Gene_Length", D),
        ("Genome_Size", L), ("GC_Content", D), ("Total_Coding_Sequences", L), ("Additional_Notes", S),
    ),
    "bin_taxonomy": _schema(
        ("sample", S), ("user_genome", S), ("classification", S), ("closest_genome_reference", S),
        ("closest_genome_reference_radius", D), ("closest_genome_ani", D), ("closest_genome_af", D),
        ("classification_method", S), ("marker_set", S),
    ),
    "gene_mapping": _schema(
        ("sample", S), ("aro_id", S), ("mapped_reads", L), ("covered_bases", L), ("ref_length", L), ("percent_covered", D), ("mean_mapq", D)
    ),
    "reference_sequences": _schema(("seq_id", S), ("collection", S), ("taxid", L), ("seq", S)),
    "tool_files": _schema(("sample", S), ("tool", S), ("file_name", S), ("content", S)),
    "model_calls": _schema(
        ("sample", S), ("origin", S), ("ORF_ID", S), ("ID", S), ("Cut_Off", S), ("Pass_Bitscore", D), ("Best_Hit_Bitscore", D),
        ("Best_Hit_ARO", S), ("Best_Identities", D), ("ARO", S), ("Percentage_Length_of_Reference_Sequence", D),
        ("AMR_Gene_Family", S), ("Drug_Class", S), ("Resistance_Mechanism", S), ("Antibiotic", S),
    ),
    "model_details": _schema(("sample", S), ("origin", S), ("detail", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one cohort table with its declared schema (no footer sampling for schema inference).

    Folders that only tell loads apart don't become columns.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name)).select(SCHEMAS[name].fieldNames())


class Tables:
    """Lazy access to the cohort tables of one folder: ``Tables(spark, d).protein_hits``.

    Each table is read once per instance, so a job that uses a table in
    several branches scans one relation (and Spark can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._loaded:
            self._loaded[name] = load(self.spark, self.tables_dir, name)
        return self._loaded[name]
