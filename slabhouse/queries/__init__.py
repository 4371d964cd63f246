"""Reports, jobs and streams exposed as functions of `(spark, data_dir)` for notebooks, dry runs and checks.

`data_dir` is a directory of source tables. A query that wraps a job or stream runs it against
an isolated scratch warehouse and returns the stored output.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL. The tests compare their results.
"""
