"""Declared table schemas, as column names mapped to Spark SQL types."""

from __future__ import annotations

from collections.abc import Mapping

from tillstar.functions.columns import quoted

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
