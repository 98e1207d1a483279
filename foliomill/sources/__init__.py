"""Readers for raw Parquet datasets, fetched documents and storage notifications."""
