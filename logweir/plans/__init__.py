"""End-to-end jobs. Each job is a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables listed in `logweir.sources.datasets`. All other job parameters are keyword
arguments with defaults. Jobs that write output accept `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries for the tests.
"""
