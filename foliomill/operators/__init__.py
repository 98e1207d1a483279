"""Reusable DataFrame operators: the refine transformation and skew-tolerant joins and scans."""
