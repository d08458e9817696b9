"""Main-text extraction from web pages using per-host wrapper induction."""
