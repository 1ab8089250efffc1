"""Predict the completeness and contamination that a quality report would give a bin.

The consolidation report estimates both from single-copy markers.  A line fitted
over the bins that have a quality report turns these estimates into the report's
scale.  Each bin is predicted by the line through all other bins, so every
prediction is held out; sums over all bins, less a bin's own part, give its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metacohort.operators.bins import bin_key

#: What is predicted, and the marker estimate that it is predicted from.
TARGETS = {"completeness": "SCG_completeness", "contamination": "SCG_redundancy"}


def reported(quality: DataFrame) -> DataFrame:
    """One row per bin of the quality report: ``sample``, ``bin`` and both values."""
    named = quality.select("sample", bin_key(F.col("Name")).alias("bin"), "Completeness", "Contamination")
    return named.groupBy("sample", "bin").agg(F.avg("Completeness").alias("completeness"), F.avg("Contamination").alias("contamination"))


def _line(n: Column, x: Column, y: Column, xx: Column, xy: Column, at: Column) -> Column:
    """The value at ``at`` of the least-squares line with these sums; their mean if all ``x`` agree, 0 without any."""
    spread = n * xx - x * x
    slope = F.when(spread > 1e-9 * F.greatest(n * xx, F.lit(1.0)), (n * xy - x * y) / spread).otherwise(0.0)
    return F.when(n > 0, (y - slope * x) / n + slope * at).otherwise(0.0)


def predict_quality(scores: DataFrame, quality: DataFrame) -> DataFrame:
    """Per row of ``scores``: ``sample``, ``bin``, ``completeness`` (0 to 100) and ``contamination`` (0 or more).

    A bin without a report is predicted by all that have one; a missing estimate counts as 0.
    """
    data = scores.select("sample", "bin", *[F.coalesce(F.col(x), F.lit(0.0)).alias(f"x_{y}") for y, x in TARGETS.items()])
    data = data.join(reported(quality), ["sample", "bin"], "left")
    bins = data.dropDuplicates(["sample", "bin"])
    parts = {}
    for y in TARGETS:
        known, x = F.col(y).isNotNull(), F.col(f"x_{y}")
        parts[y] = [F.when(known, v).otherwise(0.0) for v in (F.lit(1.0), x, F.col(y), x * x, x * F.col(y))]
    sums = bins.agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{y}{k}") for y, values in parts.items() for k, v in enumerate(values)]).first()
    found = {}
    for y, values in parts.items():
        others = [F.lit(sums[f"{y}{k}"]) - v for k, v in enumerate(values)]
        found[y] = F.greatest(F.round(_line(*others, F.col(f"x_{y}")), 6), F.lit(0.0))
    return data.select("sample", "bin", F.least(found["completeness"], F.lit(100.0)).alias("completeness"), found["contamination"].alias("contamination"))


def held_out_error(predicted: DataFrame, quality: DataFrame) -> DataFrame:
    """Per predicted ``value``: bins with a report, mean absolute error, and that of always giving their mean."""
    both = predicted.dropDuplicates(["sample", "bin"]).join(reported(quality).toDF("sample", "bin", *[f"true_{y}" for y in TARGETS]), ["sample", "bin"])
    means = both.agg(*[F.avg(f"true_{y}").alias(y) for y in TARGETS]).first()
    rows = F.inline(F.array(*[
        F.struct(F.lit(y).alias("value"), F.abs(F.col(y) - F.col(f"true_{y}")).alias("error"), F.abs(F.col(f"true_{y}") - F.lit(means[y])).alias("error_of_mean"))
        for y in TARGETS
    ]))
    return both.select(rows).groupBy("value").agg(F.count("error").alias("bins"), F.avg("error").alias("error"), F.avg("error_of_mean").alias("error_of_mean"))
