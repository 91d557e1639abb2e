"""Column expressions for product dump values. All use built-in Spark functions, with no Python UDFs."""
