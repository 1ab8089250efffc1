"""Readers and writers: the cohort tables, sequence and tool-output files, and sinks."""
