"""What the corpus pipeline keeps of copied documents."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_a_copy_with_some_text_added_is_dropped(spark):
    # made-up words; the copy shares 96 of 111 five-word n-grams with the first text
    text = " ".join(f"word{k}" for k in range(100))
    more = " ".join(f"more{k}" for k in range(15))
    docs = spark.createDataFrame([(1, text), (2, f"{text} {more}"), (3, more)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_only_the_first_of_exact_copies_is_left(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    for name in ("labels", "benchmark"):
        os.symlink(os.path.join(tables, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    planted = docs.withColumn("doc_id", docs.doc_id + 1_000_000)
    docs.unionByName(planted).write.parquet(str(tmp_path / "documents.parquet"))
    left = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()]
    assert left and max(left) < 1_000_000
