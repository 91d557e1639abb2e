"""Predefined jobs. Each takes a SparkSession and the catalogue's data directory, and returns a DataFrame.

Jobs never modify their input tables. All writes go to a new scratch lakehouse, so jobs are safe
to try on production data. Each module has a companion ``<module>_sql`` with DuckDB reference
queries for its jobs, and the tests compare the results of the two.
"""
