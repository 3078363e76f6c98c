"""Utilities that preserve parallelism when data is heavily skewed toward a single key.

They are domain-agnostic. Where a utility selects a strategy based on input size, both strategies
produce the same result.
"""
