"""Named jobs: each reads the tables in a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``capture_log.parquet``, ``flow_catalog.parquet``, ...). The
jobs are lazy: nothing runs until the caller writes or collects the result.
"""
