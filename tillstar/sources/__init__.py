"""Readers and writers for input tables, workbooks, exports and the warehouse."""
