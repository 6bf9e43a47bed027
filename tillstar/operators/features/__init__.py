"""Preprocessing and descriptive statistics for labelled feature tables."""
