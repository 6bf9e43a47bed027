"""Path utilities for any file system that Spark can read, such as HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import MissingInputError, OutputConflictError

# Matches the entries that a complete or partial Spark write leaves in its output directory.
_SPARK_OUTPUT_GLOB = "/{part-*,*=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` unless the path exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the percent-encoded ``path`` of each input file of ``df``, including empty files.

    The listing stays in the JVM, so the number of Py4J calls does not grow with the file count.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create or overwrite a marker file, optionally containing a single word."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.writeBytes(content)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the content of a marker file, or None if the file is missing or empty."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readLine()


def ensure_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``OutputConflictError`` if the path contains files that this library did not write.

    Spark's overwrite mode clears its target, so a mistyped path could delete unrelated data.
    An unused path gets a hidden sibling file as an ownership marker, which survives a failed write.
    """
    file_system, output_path = _get_fs_and_path(spark, qualify_path(spark, path))
    marker_path = (
        f"{output_path.getParent().toString()}/.{output_path.getName()}.tillstar"
    )
    has_marker = exists(spark, marker_path)
    if file_system.exists(output_path):
        owned_files = (
            file_system.globStatus(output_path.suffix(_SPARK_OUTPUT_GLOB))
            if has_marker
            else None
        )
        if len(file_system.listStatus(output_path)) > len(owned_files or []):
            raise OutputConflictError(f"{path} holds files that tillstar did not write")
    if not has_marker:
        write_marker(spark, marker_path)
