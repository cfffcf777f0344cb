"""Airline on-time analytics on Spark: from raw monthly downloads to published delay metrics."""

__version__ = "0.1.0"
