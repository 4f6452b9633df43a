"""Batch DataFrame jobs. Each has an entry point taking (spark, sf_dir), where sf_dir contains the input tables."""
