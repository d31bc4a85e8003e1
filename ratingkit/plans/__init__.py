"""Named jobs: each takes ``(spark, data_dir)``, reads the data folder's tables
and returns a DataFrame. Reference SQL for DuckDB, where a job's result can
be stated exactly, sits beside the job as a ``*_SQL`` constant over views
named after the tables."""
