"""Readers and writers: warehouse tables, landed CSV lines, Parquet and CSV outputs."""
