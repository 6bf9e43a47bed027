"""Crash-safe Parquet tables that are updated in numbered batches.

Each batch is written to its own directory and is committed once its marker file exists. Writes
are idempotent: a retry overwrites only that directory, so it never duplicates rows or corrupts
earlier batches. Concurrent writers to a table are not supported. Cleanup of superseded directories
is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema, create_local_df
from tillstar.schemas import Schema, to_ddl
from tillstar.sources.files import glob_paths, write_marker

_MARKER = "_COMMITTED"
_BLOCK_BATCHES = 100


class BatchFolders:
    """Batch directories grouped into blocks, so finding recent batches avoids a full listing."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def latest(self, through: int | None = None) -> int:
        """Return the latest committed batch ID, up to ``through`` if given, or -1 if none."""
        for block in reversed(self._numbers("block=*")):
            if committed := self._batches_in(block, through):
                return committed[-1]
        return -1

    def batches(self, after: int = -1, through: int | None = None) -> list[int]:
        """Return the committed batch IDs in the range ``(after, through]``, in ascending order."""
        blocks = [
            block
            for block in self._numbers("block=*")
            if block >= after // _BLOCK_BATCHES
        ]
        committed = (
            batch for block in blocks for batch in self._batches_in(block, through)
        )
        return [batch for batch in committed if batch > after]

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write and commit a batch, matching columns by name."""
        self._commit(rows, self._folder(batch))

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches with a ``batch`` ID column, skipping -1 (no batch)."""
        schema = {**self.schema, "batch": "bigint"}
        batch_paths = [self._folder(batch) for batch in batches if batch >= 0]
        if not batch_paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*batch_paths).drop("block")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/block={batch // _BLOCK_BATCHES}/batch={batch}"

    def _commit(self, rows: DataFrame, path: str) -> None:
        conform_to_schema(rows, self.schema).write.parquet(path, mode="overwrite")
        write_marker(self.spark, f"{path}/{_MARKER}")

    def _batches_in(self, block: int, through: int | None = None) -> list[int]:
        committed = self._numbers(f"block={block}/batch=*/{_MARKER}")
        return [batch for batch in committed if through is None or batch <= through]

    def _numbers(self, pattern: str) -> list[int]:
        """Return the last numeric partition value of each matching path, in ascending order."""
        paths = glob_paths(self.spark, f"{self.path}/{pattern}")
        return sorted(int(re.findall(r"=([0-9]+)", path)[-1]) for path in paths)


class BatchTable(BatchFolders):
    """An append-only table that compacts each completed block into a few large files."""

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, and compact the previous block if this batch starts a new one."""
        super().write(rows, batch)
        previous_block = batch // _BLOCK_BATCHES - 1
        if batch % _BLOCK_BATCHES == 0 and previous_block >= 0:
            compacted_df = self.read_batches(self._batches_in(previous_block)).hint(
                "rebalance"
            )
            self._commit(compacted_df, f"{self.path}/merged={previous_block}")

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed batches, up to and including ``through`` if given."""
        current_block = self.latest(through) // _BLOCK_BATCHES
        compacted = {
            block
            for block in self._numbers(f"merged=*/{_MARKER}")
            if block < current_block
        }
        uncompacted = [
            block for block in self._numbers("block=*") if block not in compacted
        ]
        batch_ids = [
            batch for block in uncompacted for batch in self._batches_in(block, through)
        ]
        paths = [f"{self.path}/merged={block}" for block in sorted(compacted)]
        df = self.read_batches(batch_ids).drop("batch")
        return (
            df.union(self.spark.read.schema(df.schema).parquet(*paths))
            if compacted
            else df
        )


class VersionedTable:
    """A table that is replaced atomically: readers see the old version until the next commits."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._versions = BatchFolders(spark, path, schema)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._versions.latest() >= 0

    def publish(self, rows: DataFrame) -> None:
        """Write and commit the next version."""
        self._versions.write(rows, self._versions.latest() + 1)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._versions.read_batches([self._versions.latest()]).drop("batch")


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    A batch writes only its own rows, so its cost does not grow with the table. Every
    ``snapshot_every`` batches, the changes are compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self._changes = BatchFolders(spark, f"{path}/changes", schema)
        self._snapshots = BatchFolders(spark, f"{path}/snapshots", schema)
        self._schema = schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def write(self, rows: DataFrame, batch: int) -> None:
        """Apply a batch of changes, which must contain at most one row per key."""
        self._changes.write(rows, batch)
        if (batch + 1) % self._snapshot_every == 0:
            self._snapshots.write(
                self._fold(self._snapshots.latest(batch - 1), batch), batch
            )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table state, or the state as of batch ``through`` if given."""
        return self._fold(self._snapshots.latest(through), through)

    def _fold(self, snapshot_id: int, through: int | None) -> DataFrame:
        changes_df = self._changes.read_batches(
            self._changes.batches(snapshot_id, through)
        )
        combined_df = changes_df.unionByName(
            self._snapshots.read_batches([snapshot_id])
        )
        agg_exprs = [
            self._combine(name).alias(name)
            for name in self._schema
            if name not in self._keys
        ]
        return conform_to_schema(
            combined_df.groupBy(*self._keys).agg(*agg_exprs), self._schema
        )

    @staticmethod
    def _combine(name: str) -> Column:
        return F.max_by(name, "batch")


class CounterTable(UpsertTable):
    """A table in which each batch increments the stored values by key."""

    @staticmethod
    def _combine(name: str) -> Column:
        return F.sum(name)
