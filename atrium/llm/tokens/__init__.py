"""Text tokenization and compact file storage for token ids."""
