"""Readers and writers: Parquet tables, annotation lines, BED intervals, split tables."""
