"""Read invoice workbooks as DataFrames. They are not splittable, so parallelism is per file."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.core.session import get_shuffle_partitions, get_total_cores
from tillstar.core.workspace import materialize
from tillstar.errors import MissingColumnsError, UnreadableWorkbookError
from tillstar.operators.relational.lookups import broadcast_if_small
from tillstar.operators.relational.numbering import number_rows
from tillstar.schemas import Schema, to_ddl
from tillstar.schemas.inputs import REQUIRED_HEADERS, SHEET_HEADERS
from tillstar.sources.files import get_input_files, qualify_path, require_input
from tillstar.sources.xlsx import read_first_sheet

BINARY_FILE: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"

_CELL_COLUMNS = tuple(SHEET_HEADERS.values())
# A single pass emits both the data rows and one summary row per file (where sheet_row is null).
_PARSED_SCHEMA: Schema = {
    "workbook_id": "bigint",
    "file_name": "string",
    "sheet_row": "int",
    **dict.fromkeys(_CELL_COLUMNS, "string"),
    "error": "string",
    "missing_columns": "array<string>",
    "data_rows": "bigint",
}
_ROWS_PER_BATCH = 10_000
_SHEET_ROW_BITS = 31


@dataclass(frozen=True)
class Workbooks:
    """The parsed first sheets of a set of workbooks.

    Spark lists zero-byte files but skips them when scanning. If ``listed`` provides the ``path`` of
    each input file, files without a summary row are therefore reported with an "empty file" error.
    """

    parsed: DataFrame
    listed: DataFrame | None = None

    def cells(self) -> DataFrame:
        """Return the raw invoice cells with their source file and sheet row."""
        data_df = self.parsed.where("sheet_row IS NOT NULL")
        return data_df.select("workbook_id", "file_name", "sheet_row", *_CELL_COLUMNS)

    def ordered_cells(self) -> DataFrame:
        """Return the cells with a ``row_id`` ordered by workbook id, file name and sheet row."""
        files_df = self.parsed.where("sheet_row IS NULL").select(
            "workbook_id", "file_name"
        )
        files_df = number_rows(
            files_df, [F.asc_nulls_last("workbook_id"), "file_name"], "file_number"
        )
        join_key = F.struct("workbook_id", "file_name").alias("file")
        file_numbers_df = broadcast_if_small(files_df.select(join_key, "file_number"))
        numbered_df = self.cells().select("*", join_key).join(file_numbers_df, "file")
        row_id = F.shiftleft("file_number", _SHEET_ROW_BITS) + F.col("sheet_row")
        return numbered_df.withColumn("row_id", row_id).drop("file", "file_number")

    def intake(self) -> DataFrame:
        """Return one row per file with its validation status and any failure details."""
        status = (
            F.when(F.col("error").isNotNull(), "unreadable")
            .when(F.size("missing_columns") > 0, "missing_columns")
            .when(F.col("data_rows") == 0, "empty")
            .otherwise("ok")
            .alias("status")
        )
        files_df = self.parsed.where("sheet_row IS NULL")
        if self.listed is not None:
            listed_df = self.listed.select(
                *_parse_id_and_file_name(F.substring_index("path", "/", -1))
            )
            skipped_df = listed_df.join(files_df, "file_name", "left_anti")
            empty_files_df = skipped_df.withColumn("error", F.lit("empty file"))
            files_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
        return files_df.select(
            "workbook_id", "file_name", status, "missing_columns", "data_rows", "error"
        )

    def rejected(self) -> DataFrame:
        """Return the files that are unreadable or lack a required column."""
        return self.intake().where(
            F.col("status").isin("unreadable", "missing_columns")
        )

    def require_readable(self) -> None:
        """Raise ``UnreadableWorkbookError`` if any file could not be parsed."""
        unreadable = self.intake().where("status = 'unreadable'").first()
        if unreadable is not None:
            raise UnreadableWorkbookError(
                f"Cannot read {unreadable.file_name}: {unreadable.error}"
            )

    def require_headers(self) -> None:
        """Raise ``MissingColumnsError`` if any file lacks a required column."""
        invalid = self.intake().where("status = 'missing_columns'").first()
        if invalid is not None:
            raise MissingColumnsError(
                f"{invalid.file_name} lacks {invalid.missing_columns}"
            )


def parse_workbooks(uploads_df: DataFrame) -> Workbooks:
    """Parse (workbook_id, file_name, file_bytes) rows, recording errors in each file's summary."""
    spark_schema = StructType.fromDDL(to_ddl(_PARSED_SCHEMA))
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for upload in _iter_uploads(batches):
            for record in _parse_upload(**upload):
                records.append(record)
                if len(records) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files_df = _repartition_files(
        uploads_df.select("workbook_id", "file_name", "file_bytes")
    )
    return Workbooks(files_df.mapInArrow(parse_partition, spark_schema))


def read_workbook_folder(
    spark: SparkSession,
    folder: str,
    cast_cells: Callable[[DataFrame], DataFrame] | None = None,
) -> Workbooks:
    """Parse every .xlsx file in a folder, or a single file, and materialize the result.

    Cells remain strings unless ``cast_cells`` is given to cast them before materialization.
    """
    require_input(spark, folder)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", WORKBOOK_PATTERN)
        .load(folder)
    )
    parsed_df = parse_workbooks(binary_files_to_uploads(files_df)).parsed
    return Workbooks(
        materialize(cast_cells(parsed_df) if cast_cells else parsed_df),
        get_input_files(files_df),
    )


def binary_files_to_uploads(files_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to (workbook_id, file_name, file_bytes).

    The id is the file name's numeric prefix, or null if it has none.
    """
    content = F.col("content").alias("file_bytes")
    return files_df.select(
        *_parse_id_and_file_name(F.col("_metadata.file_name")), content
    )


def unpack_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each upload to a folder as ``<workbook_id>.xlsx``, directly from the executors.

    Files are written to a temporary path and then renamed, so a watcher never sees a partial file.
    """
    location = qualify_path(uploads_df.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )
    file_system, root = pyarrow.fs.FileSystem.from_uri(quote(location, safe=":/@"))
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for upload in _iter_uploads(batches):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(upload["file_bytes"])
            file_system.move(temp_path, f"{root}/{upload['workbook_id']}.xlsx")
        return iter(())

    result_df = uploads_df.select("workbook_id", "file_bytes").mapInArrow(
        write_partition, "workbook_id bigint"
    )
    result_df.write.format("noop").mode("append").save()


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition to reduce skew: scans group the largest files together, and parsing is costly."""
    spark = files_df.sparkSession
    num_partitions = min(files_df.rdd.getNumPartitions(), get_shuffle_partitions(spark))
    return files_df.repartition(max(num_partitions, get_total_cores(spark)))


def _parse_id_and_file_name(encoded_name: Column) -> list[Column]:
    # Spark percent-encodes file names but leaves "+" literal, so it must not decode to a space.
    name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    leading_number = F.regexp_extract(name, r"^-?[0-9]+", 0).try_cast("bigint")
    return [leading_number.alias("workbook_id"), name.alias("file_name")]


def _iter_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _parse_upload(
    workbook_id: int | None, file_name: str, file_bytes: bytes
) -> Iterator[dict]:
    metadata = {"workbook_id": workbook_id, "file_name": file_name}
    try:
        sheet = read_first_sheet(
            file_bytes, list(SHEET_HEADERS), date_header="InvoiceDate"
        )
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, zlib and XML modules.
        yield {**metadata, "error": f"{type(error).__name__}: {error}"}
        return
    missing = [header for header in REQUIRED_HEADERS if header not in sheet.headers]
    yield {**metadata, "missing_columns": missing, "data_rows": len(sheet.rows)}
    for row_number, values in sheet.rows:
        yield {
            **metadata,
            "sheet_row": row_number,
            **dict(zip(_CELL_COLUMNS, values, strict=True)),
        }
