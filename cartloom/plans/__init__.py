"""Job definitions. Each job takes a SparkSession and a data directory, composes operators and returns a DataFrame.

Jobs that write tables, reports or models also take `output_dir`. A job module's `*_sql` counterpart contains
equivalent DuckDB queries, which the tests use as an independent reference.
"""
