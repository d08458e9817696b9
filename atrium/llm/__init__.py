"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. See its README for a description of each operator.
"""
