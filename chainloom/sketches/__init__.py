"""Approximate aggregations and similarity search for datasets too large to compare pairwise."""
