"""Detection and collapsing of periodic (consecutively repeated) spans of text."""
