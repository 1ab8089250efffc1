"""How different samples are, by what they share of weighted features such as species or genes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A feature that most samples hold is compared in this many tasks.
BLOCKS = 16


def _pairs(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``a`` with ``sample_a`` and of ``b`` with a later ``sample_b`` that agree in ``keys``, in blocks of samples."""
    left = a.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    right = b.withColumn("_block", F.pmod(F.hash("sample_b"), F.lit(BLOCKS)))
    return left.join(right, [*keys, "_block"]).where("sample_a < sample_b").drop("_block")


def sample_distances(samples: DataFrame, features: dict[str, DataFrame]) -> DataFrame:
    """One row per two of ``samples`` (``sample``), with a column ``<name>_distance`` for each entry of ``features``.

    Each entry holds ``sample``, ``feature`` (text) and a positive ``weight``.  A
    feature's share is its part of the sample's total weight; the distance is 1
    minus the summed smaller shares, so a sample's depth doesn't matter.  It is
    NULL when one of the two has no feature.
    """
    shares = None
    for name, df in features.items():
        total = df.groupBy("sample").agg(F.sum("weight").alias("_total"))
        part = df.join(total, "sample").select(
            "sample", F.lit(name).alias("kind"), "feature", (F.col("weight") / F.col("_total")).alias("share")
        )
        shares = part if shares is None else shares.unionByName(part)
    a = shares.select(F.col("sample").alias("sample_a"), "kind", "feature", F.col("share").alias("share_a"))
    b = shares.select(F.col("sample").alias("sample_b"), "kind", "feature", F.col("share").alias("share_b"))
    common = _pairs(a, b, ["kind", "feature"]).groupBy("sample_a", "sample_b").agg(
        *[F.sum(F.when(F.col("kind") == n, F.least("share_a", "share_b"))).alias(n) for n in features]
    )
    held = shares.groupBy("sample").agg(*[F.max(F.col("kind") == n).alias(f"has_{n}") for n in features])
    known = samples.distinct().join(held, "sample", "left")
    sides = [known.select([F.col(c).alias(f"{c}_{s}") for c in known.columns]) for s in "ab"]
    every = _pairs(*sides, []).join(common, ["sample_a", "sample_b"], "left")
    distance = lambda n: F.when(F.col(f"has_{n}_a") & F.col(f"has_{n}_b"), F.round(1 - F.coalesce(F.col(n), F.lit(0.0)), 6))
    return every.select("sample_a", "sample_b", *[distance(n).alias(f"{n}_distance") for n in features])
