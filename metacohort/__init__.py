"""metacohort: metagenomic cohort analytics on Spark DataFrames.

Operators take DataFrames and return DataFrames; every sample of a cohort is
processed in one Spark plan, keyed by ``sample`` throughout.
"""

__version__ = "0.1.0"
