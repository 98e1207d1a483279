"""Batch jobs that keep the raw zone and the refined table up to date."""
