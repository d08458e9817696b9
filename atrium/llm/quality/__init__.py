"""Document quality filtering using host-level rules or a learned score."""
