"""Jobs over a folder of cohort tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs compose the operators into one lazy plan; writing results is left to
the caller or to the ``write_*`` helpers of each module.
"""
