"""Grouping of rare spelling variants under their canonical form."""
