"""Built-in queries over a data directory, each a function taking (spark, data_dir).

Most modules have a companion module with an independent DuckDB SQL implementation, which the
tests use as a reference for the expected results.
"""
