"""Operators that turn a crawl into training data: filtering, deduplication, tokenisation, packing and search.

Each operator reads only its declared columns, so other columns can have any name. Tasks process their input
in bounded batches; only a single document is required to fit in a task's memory.
"""
