"""Complete jobs over a folder of Parquet tables: functions of (spark, data_dir)."""
