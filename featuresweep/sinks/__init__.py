"""Sinks: append-only Parquet tables and text reports, written in atomic loads."""
