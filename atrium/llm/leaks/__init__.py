"""Benchmark contamination detection: find benchmark text in documents, including edited copies."""
