"""SAM flag bits and CIGAR arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRED, PROPER, UNMAPPED, MATE_UNMAPPED = 1, 2, 4, 8
REVERSE, MATE_REVERSE = 16, 32
FIRST_MATE, SECOND_MATE = 64, 128
SECONDARY, QC_FAIL, DUPLICATE, SUPPLEMENTARY = 256, 512, 1024, 2048


def has_all(flag: Column, bits: int) -> Column:
    """All of ``bits`` are set in ``flag``."""
    return (flag.bitwiseAND(F.lit(bits))) == F.lit(bits)


def has_none(flag: Column, bits: int) -> Column:
    """None of ``bits`` is set in ``flag``."""
    return (flag.bitwiseAND(F.lit(bits))) == F.lit(0)


def ref_span(cigar: Column) -> Column:
    """Reference bases consumed by a CIGAR: total length of M, D, N, = and X; NULL for ``*``."""
    lengths = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MDN=X]"), 1)
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
    return F.when(cigar != F.lit("*"), total)
