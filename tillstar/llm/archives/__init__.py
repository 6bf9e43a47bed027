"""Writing, normalising and reading web archives."""
