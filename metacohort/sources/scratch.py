"""Materialised intermediate results for iterative jobs.

Iterative jobs (lineages, connected components, label propagation) cut
their plan after each round by writing the round's state as Parquet under
the shared checkpoint folder (``spark.checkpoint.dir``) and reading it back.
Each call writes a new folder, so a retried or concurrent run never reads
another run's partial state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from metacohort.session import fresh_scratch_path


def materialize_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the checkpoint root; return it read back and the folder."""
    spark = df.sparkSession
    path = fresh_scratch_path(spark, "state", name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return it read back."""
    return materialize_at(df, name)[0]
