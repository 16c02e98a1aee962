"""Readers and writers: daily feed files, Parquet tables, CSV results and the incremental store."""
