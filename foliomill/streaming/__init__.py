"""Structured Streaming jobs. Each call processes the available data, writes the results and stops."""
