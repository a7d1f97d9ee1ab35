"""Readers and writers: warehouse tables, CSV files, streams and stored tables."""
