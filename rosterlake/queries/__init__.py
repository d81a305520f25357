"""Entry points for all jobs and reports, each taking a SparkSession and the input table folder.

Queries that need a lake or warehouse create a new one in the shared scratch folder, so runs are
isolated. Most queries have a matching `*_SQL` constant: an independent DuckDB reference query over
the same tables, which the tests use to verify the result.
"""
