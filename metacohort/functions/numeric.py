"""Rounding, ratios and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round2(x: Column) -> Column:
    """Round to two decimals, half to even on the exact binary value of the double.

    ``format_number`` rounds the exact binary value (so 2.675, stored just below,
    gives 2.67); ``bround`` would round its shortest decimal text instead.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def format_count(n: Column) -> Column:
    """Integer with thousands separators: 1234567 gives ``1,234,567``."""
    return F.format_number(n, 0)


def format_percent(x: Column) -> Column:
    """Exactly two decimals, rounded half to even on the binary value, then ``%``: 2.675 gives ``2.67%``."""
    return F.concat(F.regexp_replace(F.format_number(x, 2), ",", ""), F.lit("%"))
