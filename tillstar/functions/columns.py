"""Safe handling of column names such as ``petal width (cm)`` or ``class_v1.2``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a column by its exact name, without treating dots as struct field access."""
    return F.col(quoted(value)) if isinstance(value, str) else value
