"""Ready-to-run jobs over a dataset directory containing one ``<table>.parquet`` per input table.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use their
own scratch warehouse, so the dataset is never modified. A ``<JOB>_SQL`` constant holds the equivalent
DuckDB query, which the tests use to verify the job's output.
"""
