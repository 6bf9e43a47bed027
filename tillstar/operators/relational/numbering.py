"""Consecutive row numbers and running totals over whole tables.

An unpartitioned window would move every row to one task. Instead, rows are range-partitioned and
numbered within each partition, then offset by the row count of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.core.workspace import materialize
from tillstar.functions.columns import ColumnOrName, column, quoted
from tillstar.operators.relational.lookups import broadcast_if_small

# monotonically_increasing_id() stores a row counter in these low bits and the partition id above.
_COUNTER_BITS = 33


def number_rows(
    frame: DataFrame, order: Sequence[ColumnOrName], name: str, start_after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start_after + 1``. ``order`` must have no ties."""
    # The sort picks partition bounds by sampling, so materialize it to prevent recomputation.
    sorted_df = materialize(
        frame.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(column(name), _COUNTER_BITS).cast("int")
    offset = slice_offset(
        partition_id, sorted_df.groupBy(partition_id).count().collect()
    )
    local_index = column(name).bitwiseAND(2**_COUNTER_BITS - 1)
    return sorted_df.withColumn(name, local_index + offset + (start_after + 1))


def number_distinct(frame: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, numbered from 1 in ascending order."""
    return number_rows(frame.select(*columns).distinct(), columns, name)


def number_in_file_order(scan: DataFrame, name: str) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file path and position in the file."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return number_rows(scan.withColumn("_place", sort_key), ["_place"], name).drop(
        "_place"
    )


@dataclass(frozen=True)
class IdOrder:
    """A rank index over unique integer ids, stored as one bitmask per 64 consecutive ids.

    Designed for fact tables: rows are numbered by joining to a table with up to 64 times fewer
    rows, without sorting or materializing the facts.
    """

    id_column: str
    masks: DataFrame

    @classmethod
    def of(cls, frame: DataFrame, id_column: str) -> IdOrder:
        """Build the index in one pass over the id column. Fails on null or duplicate ids."""
        id_sql = quoted(id_column)
        mask = F.expr(f"bit_or(shiftleft(1L, int({id_sql} & 63)))")
        error = F.raise_error(f"The column {id_column} has to be unique and never null")
        validated_mask = F.when(F.bit_count(mask) == F.count("*"), mask).otherwise(
            error
        )
        masks = frame.groupBy(F.expr(f"shiftright({id_sql}, 6) AS _block")).agg(
            validated_mask.alias("_mask")
        )
        masks_with_counts = running_totals(
            masks, ["_block"], _ids_so_far=F.bit_count("_mask")
        )
        return cls(id_column, broadcast_if_small(masks_with_counts))

    def number(self, frame: DataFrame, name: str) -> DataFrame:
        """Add the 1-based rank of each row's id. The ids must be in the index."""
        id_sql = quoted(self.id_column)
        joined = frame.join(self.masks, F.expr(f"shiftright({id_sql}, 6) = _block"))
        rank = F.expr(
            f"_ids_so_far + 1 - bit_count(shiftrightunsigned(_mask, int({id_sql} & 63)))"
        )
        return joined.withColumn(name, rank).drop(*self.masks.columns)


def number_by_id(frame: DataFrame, id_column: str, name: str) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by a unique integer id that may be sparse."""
    return IdOrder.of(frame, id_column).number(frame, name)


def running_totals(
    frame: DataFrame, order: Sequence[ColumnOrName], **values: ColumnOrName
) -> DataFrame:
    """Add an inclusive running total of each integer or decimal value, named by its keyword."""
    partitioned = frame.repartitionByRange(*order).withColumn(
        "_slice", F.spark_partition_id()
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(column(value)) for name, value in values.items()}
    local_sums = materialize(
        partitioned.withColumns({name: sums[name].over(window) for name in sums})
    )
    partition_sums = (
        local_sums.groupBy("_slice")
        .agg(*[sums[name].alias(name) for name in sums])
        .collect()
    )

    def add_partition_offset(name: str) -> Column:
        totals = [(row["_slice"], row[name]) for row in partition_sums]
        return column(name) + slice_offset(F.col("_slice"), totals)

    return local_sums.withColumns(
        {name: add_partition_offset(name) for name in sums}
    ).drop("_slice")


def slice_offset(partition_id: Column, totals: Iterable[tuple]) -> Column:
    """Sum the totals of all preceding partitions, given (0-based partition id, total) pairs."""
    by_partition = dict(totals)
    preceding_totals = (
        by_partition.get(i) or 0 for i in range(max(by_partition, default=0))
    )
    return F.expr(
        f"array({', '.join(map(str, accumulate(preceding_totals, initial=0)))})"
    )[partition_id]


def top_rows(frame: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order``, with a 1-based ``rank`` as the first column."""
    top_df = frame.orderBy(*order).limit(count)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_rows_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return frame.withColumn("rank", rank).where(F.col("rank") <= count)
