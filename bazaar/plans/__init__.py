"""The named reports and jobs.  Each takes ``(spark, base_dir)`` where
``base_dir`` is the folder holding the tables as ``<name>.parquet``."""
