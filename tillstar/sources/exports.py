"""CSV and JSON exports that round-trip losslessly. Each task writes its own files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import Schema, to_ddl
from tillstar.sources.files import ensure_safe_to_overwrite, require_input

# Escape quotes by doubling them (RFC 4180), and preserve whitespace and microsecond precision.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Cap the file size: multiline CSV is not splittable, so a single task has to read each file.
_ROWS_PER_CSV_FILE = 1_000_000


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header row, overwriting any previous export."""
    ensure_safe_to_overwrite(frame.sparkSession, folder)
    frame.write.options(
        **_CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
    ).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV files, parsing unquoted empty fields as null and ``""`` as an empty string.

    With a schema, the files must have been written by ``write_csv`` with those columns. Without
    one, they can come from any tool and every column is read as a string.
    """
    require_input(spark, path)
    # Use a random nullValue sentinel, since Spark's default converts empty strings to null.
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if schema is not None:
        reader = reader.schema(to_ddl(schema)).option("lineSep", "\n")
    return reader.csv(path)


def write_json(frame: DataFrame, folder: str) -> None:
    """Write JSON Lines files, including null fields, overwriting any previous export."""
    ensure_safe_to_overwrite(frame.sparkSession, folder)
    frame.write.options(
        ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).json(folder, mode="overwrite")


def write_run_metadata(
    metadata_df: DataFrame, folder: str, data_source: str | None
) -> None:
    """Write run metadata as JSON to ``<folder>/run``, with ``data_source`` as the first column."""
    source_col = F.lit(data_source).cast("string").alias("data_source")
    write_json(metadata_df.select(source_col, "*"), f"{folder}/run")


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON records with the given schema, failing fast on malformed records."""
    require_input(spark, path)
    return spark.read.schema(to_ddl(schema)).json(path, mode="FAILFAST")


def write_parquet(frame: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and read it back."""
    ensure_safe_to_overwrite(frame.sparkSession, folder)
    frame.write.parquet(folder, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet with the given or inferred schema; raise ``MissingInputError`` if absent."""
    require_input(spark, path)
    return (
        spark.read if schema is None else spark.read.schema(to_ddl(schema))
    ).parquet(path)
