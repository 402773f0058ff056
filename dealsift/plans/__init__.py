"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; to choose the output path, call the job in
`dealsift.jobs` or `dealsift.streaming` directly. Each query module has accompanying `.sql` files with reference
implementations in plain DuckDB SQL, which the tests compare against. Files that are not named after a query define
shared steps, or the exactly specified part of a result that may otherwise vary.
"""
