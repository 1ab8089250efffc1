"""Turn raw documents into a clean, encoded training corpus, one stage after the other.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result to the shared folder and reads it again, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm import decontaminate, line_dedup, ngram_join, quality_model, sentence_pieces
from metacohort.llm.text import SPACED_WORD, read_table
from metacohort.sources.scratch import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_model.score(F.col("text"), model) >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that lose all their words by it."""
    left = line_dedup.drop_repeated_lines(docs)
    kept = left.where((F.col("n_dropped") == 0) | F.col("text").rlike(SPACED_WORD))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group that shares at least 80% of its five-word n-grams."""
    groups = ngram_join.similar_groups(docs, n=5, percent=80)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    dirty = materialize(found.where("contaminated").select("doc_id"), "contaminated_ids")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_texts(docs, model, keep_words=False)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_").lower())
    return docs
