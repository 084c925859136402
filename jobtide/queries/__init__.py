"""Predefined queries over a dataset: a directory that stores each input as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write use a new
warehouse in the shared checkpoint directory and never modify the dataset.

Where a query can be expressed in SQL, an adjacent `<NAME>_SQL` constant provides a DuckDB reference
implementation over views named after the inputs. The SQL is written for readability, and the tests
compare the query's output against it.
"""
