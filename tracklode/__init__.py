"""Tracklode ingests raw playlist pages into a Parquet store and analyses them with Spark."""

__version__ = "0.1.0"
