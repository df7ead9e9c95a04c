"""Operators that turn a crawled corpus into training data: filters, deduplication, mixing, packing, formatting and scoring."""
