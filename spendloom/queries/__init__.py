"""Query entry points for every analysis, each taking ``(spark, data_dir)`` for a directory of input tables.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``; to choose the
location, call the job in :mod:`spendloom.plans` or :mod:`spendloom.streaming` directly.

Each module has a companion ``<module>_sql`` with DuckDB reference queries, written for simplicity rather
than scale. The tests compare each query's results with its reference query.
"""
