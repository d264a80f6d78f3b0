"""Jobs: compositions of sources and operators that read and write layers.

Each module holds the job functions (taking DataFrames and paths) and, for
use on a folder of registry tables stored as `<name>.parquet`, functions of
(spark, tables_dir) that run a job end to end and return its result.
"""
