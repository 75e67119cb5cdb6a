"""Batch jobs over stored tables, each a DataFrame-to-DataFrame function."""
