"""Data quality checks for fetched payloads, landed files and their notifications."""
