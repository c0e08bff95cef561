"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also publish results accept an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. Each module has a `<module>_sql` counterpart with the equivalent DuckDB SQL, used by the tests.
"""
