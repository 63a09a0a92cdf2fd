"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify their input directory. Those that need to write use the cluster's shared scratch
directory, working on copies where needed; ``rxmill.jobs`` does the same with user-specified paths.

Each query module has a ``*_sql`` counterpart that computes the same results independently in
DuckDB SQL.
"""
