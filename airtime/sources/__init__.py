"""Readers and writers: Parquet source tables, workbooks, delimited text and the client store."""
