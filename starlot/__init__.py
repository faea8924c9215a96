"""Incremental loads, data quality checks and reports for a vehicle sales star schema on Spark."""

__version__ = "0.1.0"
