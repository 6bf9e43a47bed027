"""Tokenization, detokenization and token counting."""
