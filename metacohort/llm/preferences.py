"""Format preference data: one shared prompt and two masked completions per pair.

Chosen and rejected conversations arrive as rows of turns.  The turns that
both sides have in common from the start are the prompt and are rendered once;
what follows on either side is a completion, of which only assistant turns
count for the loss.  Every turn stays a row of its own, so a conversation of
any length is formatted without being gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
END = "<|end|>\n"


def _turns(rows: DataFrame) -> DataFrame:
    """Distinct turns; null roles and texts read as empty.  Turns without an id or a number can't be placed."""
    empty = F.lit("")
    placed = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    return placed.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).distinct()


def _digests(turns: DataFrame, name: str) -> DataFrame:
    """One fingerprint and count per conversation and turn number; several texts may share a number."""
    return turns.groupBy("conv_id", "turn").agg(
        F.sum(F.xxhash64("role", "text").cast("decimal(20,0)")).alias(f"{name}_print"), F.count(F.lit(1)).alias(f"{name}_n")
    )


def first_difference(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per conversation on both sides, the first turn number where they part: ``conv_id``, ``parts_at``.

    Null when they never do.
    """
    both = _digests(chosen, "chosen").join(_digests(rejected, "rejected"), ["conv_id", "turn"], "full")
    same = F.col("chosen_print").eqNullSafe(F.col("rejected_print")) & F.col("chosen_n").eqNullSafe(F.col("rejected_n"))
    ends = both.groupBy("conv_id").agg(
        F.min(F.when(~same, F.col("turn"))).alias("parts_at"), F.count("chosen_n").alias("c"), F.count("rejected_n").alias("r")
    )
    return ends.where("c > 0 AND r > 0").select("conv_id", "parts_at")


def _escaped(text: Column) -> Column:
    """``text`` with a backslash more between any ``<`` and ``|``, so that it can't hold a turn marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit(END))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rendered turns of every pair (``conv_id``, ``turn``, ``role``, ``text`` on both sides, paired by ``conv_id``).

    Returns ``conv_id``, ``part`` (prompt, chosen or rejected), ``turn``,
    ``rendered`` and the characters of it that count for the loss, from
    ``loss_start`` up to but without ``loss_end`` (equal where none do).  Read in
    the order of ``turn``, a part's rows are its text.  Conversations that only
    one side has are left out; equal sides give a prompt alone; repeated turns
    count once; other columns are ignored.  ``<|`` in a role or text becomes
    ``<\\|``, and ``<\\|`` gets another backslash, so no text starts or ends a turn.
    """
    chosen, rejected = _turns(chosen), _turns(rejected)
    parts_at = first_difference(chosen, rejected)
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    good = chosen.join(parts_at, "conv_id").withColumn("part", F.when(shared, F.lit("prompt")).otherwise(F.lit("chosen")))
    bad = rejected.join(parts_at, "conv_id").where(~shared).withColumn("part", F.lit("rejected"))
    trained = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    header = F.char_length("role") + len(HEADER.format(role=""))
    turns = good.unionByName(bad).withColumns({"role": _escaped(F.col("role")), "text": _escaped(F.col("text"))})
    return turns.select(
        "conv_id", "part", "turn",
        _rendered(F.col("role"), F.col("text")).alias("rendered"),
        F.when(trained, header).otherwise(F.lit(0)).alias("loss_start"),
        F.when(trained, header + F.char_length("text") + len(END)).otherwise(F.lit(0)).alias("loss_end"),
    )
