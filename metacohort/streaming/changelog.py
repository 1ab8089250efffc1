"""A keyed output table kept as a log of per-batch changes.

Each micro-batch writes its changed rows (and deletions) into a new folder
``batch_id=<n>/attempt=<id>``; nothing is ever overwritten.  A batch replayed
after a restart writes the same rows again under another attempt, which is
harmless: the current table is every key's latest change that is not a
deletion, one row per key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
DELETED = "deleted"


class ChangelogTable:
    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path
        self.keys = keys
        self.schema = schema

    def _log_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields) + [T.StructField(DELETED, T.BooleanType()), T.StructField(BATCH, T.LongType()),
                                        T.StructField("attempt", T.StringType())]
        )

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Record ``changes`` (the table's columns plus a boolean ``deleted``) as batch ``batch_id``."""
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        out = changes.select(*cols, F.col(DELETED).cast("boolean"))
        target = f"{self.path}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}"
        out.write.mode("errorifexists").parquet(target)

    def current(self, spark: SparkSession) -> DataFrame:
        """Each key's latest change, deletions dropped."""
        try:
            log = spark.read.schema(self._log_schema()).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        latest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        return (
            log.withColumn("_r", F.row_number().over(latest))
            .where((F.col("_r") == 1) & ~F.col(DELETED))
            .select([f.name for f in self.schema.fields])
        )
