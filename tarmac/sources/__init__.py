"""Readers and writers: Parquet tables, CSV drop files, JDBC tables, topics."""
