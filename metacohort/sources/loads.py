"""Tables that grow load by load, each of them whole or not at all.

A load adds the rows of files that no earlier load read.  It is written aside,
with its rejected records and the list of its files, and takes effect when its
folder is moved into the table's.  A run that stops before leaves the table as it
was, and its successor reads the same files again.  On object stores that copy
instead of moving, let nobody read a table while it is loaded.

A cohort folder then holds ``<table>.parquet/load=<name>``, ``rejected/<table>/load=<name>``
and ``loaded/<table>/load=<name>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.sources.files import files_at
from metacohort.sources.tables import table_path

FILES = "sample string, part string, path string, size long, changed long"
REJECTED = "sample string, record string, reason string"
File = tuple[str, str, str, int, int]


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _loads(spark: SparkSession, out: str, table: str) -> list[str]:
    files, path = _folder(spark, table_path(out, table))
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return sorted(n.removeprefix("load=") for n in names if n.startswith("load="))


def _of_loads(spark: SparkSession, out: str, folder: str, table: str, schema: str) -> DataFrame:
    """What the table's loads wrote to ``folder``; loads that never took effect don't count."""
    done = _loads(spark, out, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, load string").parquet(f"{out}/{folder}/{table}").where(F.col("load").isin(done)).drop("load")


def loaded_files(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The files whose rows ``table`` holds: ``sample``, ``part``, ``path``, ``size``, ``changed``."""
    return _of_loads(spark, out, "loaded", table, FILES)


def rejected_records(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Records that were set aside while ``table`` was loaded: ``sample``, ``record``, ``reason``."""
    return _of_loads(spark, out, "rejected", table, REJECTED)


def new_files(spark: SparkSession, out: str, table: str, listed: list[tuple[str, str, str]]) -> tuple[list[File], bool]:
    """The files under ``listed`` paths (``sample``, ``part``, ``path``) that ``table`` hasn't loaded, and if it has loaded any.

    Raises ValueError if a loaded file has changed since, as its old rows can't be told from others.
    """
    known = {r.path: (r.size, r.changed) for r in loaded_files(spark, out, table).collect()} if _loads(spark, out, table) else {}
    found = [(sample, part, *f) for sample, part, path in listed for f in files_at(spark, path)]
    if changed := sorted({path for _, _, path, *now in found if known.get(path, tuple(now)) != tuple(now)}):
        raise ValueError(f"changed since they were loaded, load them into a new folder: {', '.join(changed)}")
    return sorted({f for f in found if f[2] not in known}), bool(known)


def add_load(out: str, table: str, files: list[File], rows: DataFrame, rejected: DataFrame, partition_by: tuple[str, ...]) -> None:
    """Add ``rows`` of ``files`` to ``table``, and the ``rejected`` records to those set aside."""
    spark, name = rows.sparkSession, f"load=n{uuid.uuid4().hex}"
    written = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    written.parquet(f"{out}/staged/{table}/{name}")
    rejected.write.parquet(f"{out}/rejected/{table}/{name}")
    spark.createDataFrame(files, FILES).write.parquet(f"{out}/loaded/{table}/{name}")
    start_table(spark, out, table)
    store, staged = _folder(spark, f"{out}/staged/{table}/{name}")
    if not store.rename(staged, _folder(spark, f"{table_path(out, table)}/{name}")[1]):
        raise OSError(f"could not move {staged} into the table")


def start_table(spark: SparkSession, out: str, table: str) -> None:
    """Make ``table`` readable, empty if nothing was loaded."""
    store, path = _folder(spark, table_path(out, table))
    store.mkdirs(path)
