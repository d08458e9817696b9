"""Exact substring deduplication using suffix arrays."""
