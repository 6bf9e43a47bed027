"""Corpus deduplication at the passage, document and chunk level."""
