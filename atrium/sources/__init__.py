"""Schemas, readers, writers and incrementally updated tables."""
