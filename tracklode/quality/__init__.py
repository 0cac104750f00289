"""Data quality checks and issue logging for landed pages and stored tables."""
