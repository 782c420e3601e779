"""Batch and streaming analytics over taxi and for-hire trip records, built on Spark DataFrames."""

__version__ = "0.1.0"
