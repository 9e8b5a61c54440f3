"""Readers and writers: Parquet tables, delimited files and landing folders, JDBC, reports and exports."""
