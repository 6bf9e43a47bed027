"""Helpers for processing document texts with NumPy in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.core.frames import require_columns
from tillstar.functions.columns import ColumnOrName, column
from tillstar.llm.support.ragged import slices_by_weight

# Processing a chunk uses tens of times its size in memory.
CHUNK_BYTES = 1 << 21
_ROW_BYTES = 64

ChunkFunction = Callable[[pa.RecordBatch], Sequence]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized, non-null ``text``, dropping rows with a null id."""
    require_columns(documents, ["doc_id", "text"])
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected_df`` on ``doc_id``, preserving all columns."""
    join_key = unique_column_name(documents, "rejected_id")
    rejected_ids = rejected_df.select(F.col("doc_id").alias(join_key))
    return documents.join(rejected_ids, F.col("doc_id") == F.col(join_key), "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` of a string or binary array; values are never split."""
    return slices_by_weight(
        pc.binary_length(values).to_numpy() + _ROW_BYTES, CHUNK_BYTES
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty chunks by the byte size of the ``chunk_by`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch[chunk_by]))


def map_chunks(
    df: DataFrame, chunk_fn: ChunkFunction, schema: str, chunk_by: str = "text"
) -> DataFrame:
    """Apply ``chunk_fn`` to every chunk; it must return one array per column of ``schema``."""
    return map_chunks_with_setup(df, lambda: chunk_fn, schema, chunk_by)


def map_chunks_with_setup(
    df: DataFrame,
    setup_fn: Callable[[], ChunkFunction],
    schema: str,
    chunk_by: str = "text",
) -> DataFrame:
    """Like ``map_chunks``, but call ``setup_fn`` once per task to create the chunk function."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_fn = None
        for chunk in iter_chunks(batches, chunk_by):
            chunk_fn = chunk_fn or setup_fn()
            yield pa.record_batch(list(chunk_fn(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
