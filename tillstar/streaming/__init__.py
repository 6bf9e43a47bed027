"""Structured Streaming versions of the loads, data quality checks and models.

No job sets a watermark, because invoices can arrive months late and must not be dropped.
"""
