"""Jobs users run.  Each takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; ``tables_dir`` holds one Parquet file per table."""
