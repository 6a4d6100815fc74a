"""Structured Streaming jobs: deduplicating arriving order lines and keeping monthly MRR current."""
