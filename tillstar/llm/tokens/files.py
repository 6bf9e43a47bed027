"""Finding and loading tokenizer files."""

from __future__ import annotations

import os
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

from tillstar.errors import MissingInputError
from tillstar.sources.files import require_input

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return f"{directory.rstrip('/')}/{file_name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file as bytes, from the driver's local disk unless the path is a URI.

    Tasks receive the bytes by broadcast, so executors do not need access to the file.
    """
    uri = path if "://" in path else f"file://{Path(path).resolve()}"
    require_input(spark, uri)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    with closing(
        jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(jvm_path)
    ) as stream:
        return bytes(stream.readAllBytes())
