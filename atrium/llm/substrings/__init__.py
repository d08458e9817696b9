"""Cross-document substring deduplication using prefix-partitioned suffix trees."""
