"""Readers: Parquet source tables, SQLite files, stored tables and the genome store."""
