"""Structured Streaming jobs that keep cohort tables current while inputs arrive."""
