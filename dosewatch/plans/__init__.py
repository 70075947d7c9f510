"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

`data_dir` contains the tables as `<name>.parquet`, or is the target of an earlier load. Jobs that
write output publish it under `target`, by default a new directory under `spark.checkpoint.dir`.

The `sql` directory contains reference queries defining the expected output of the exact jobs.
"""
