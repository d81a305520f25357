"""Data quality checks and profiling for diagnosing problems in delivered data."""
