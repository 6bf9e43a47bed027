"""Blockwise pairwise comparison of rows without materializing a cross join."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.core.frames import collect_at_most, create_local_df
from tillstar.core.session import get_shuffle_partitions, get_total_cores

MAX_CELLS = 1 << 14
_MIN_BLOCK_ROWS = 1_000
_TILES_PER_CORE = 4
_TILE_LAYOUT_SCHEMA = {
    "cell": "int",
    "first_tile": "bigint",
    "height": "bigint",
    "width": "bigint",
}

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def compare_in_blocks(
    probes: DataFrame,
    targets: DataFrame,
    compare: TileFunction,
    schema: str,
    max_probes: int,
    max_targets: int,
) -> DataFrame:
    """Apply ``compare`` blockwise, covering each probe-target pair in a ``cell`` exactly once.

    Each side of a cell is hash-partitioned into blocks by ``id``, and each call receives a tile:
    one block from each side. Target blocks are as large as memory allows, to minimise the partial
    results to merge per probe. Probe blocks are small enough to balance load, so a skewed cell is
    spread across tasks. Both DataFrames are scanned twice, so they should be materialized.
    """
    spark = probes.sparkSession
    tagged_df = probes.selectExpr("cell", "true AS probe").union(
        targets.selectExpr("cell", "false")
    )
    counts_df = tagged_df.groupBy("cell").agg(
        F.count_if("probe"), F.count_if(~F.col("probe"))
    )
    sizes = sorted(collect_at_most(counts_df, MAX_CELLS, "cells"))
    layout, num_tiles = _plan_tile_layout(
        sizes, get_total_cores(spark), max_probes, max_targets
    )
    layout_df = F.broadcast(create_local_df(spark, layout, _TILE_LAYOUT_SCHEMA))

    def replicate_to_tiles(
        df: DataFrame, replica_count_col: str, tile_offset_sql: str
    ) -> GroupedData:
        replica_idx = F.explode(F.sequence(F.lit(0), F.col(replica_count_col) - 1))
        replicated_df = df.join(layout_df, "cell").withColumn("copy", replica_idx)
        tiled_df = replicated_df.selectExpr(
            *df.columns, f"first_tile + {tile_offset_sql} AS tile"
        )
        return group_by_tile(tiled_df, num_tiles)

    probe_groups = replicate_to_tiles(
        probes, "width", "pmod(xxhash64(id), height) * width + copy"
    )
    target_groups = replicate_to_tiles(
        targets, "height", "copy * width + pmod(xxhash64(id), width)"
    )
    return probe_groups.cogroup(target_groups).applyInArrow(compare, schema)


def compare_all_pairs(
    df: DataFrame, compare: TileFunction, schema: str, max_block_rows: int
) -> DataFrame:
    """Apply a symmetric ``compare`` blockwise, covering each pair of rows in exactly one call.

    Rows are hash-partitioned into blocks by ``id``. Each call receives either two distinct blocks,
    in one order only, or the same table object as both arguments. The DataFrame is scanned twice,
    so it should be materialized.
    """
    row_count = df.count()
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    balanced_blocks = math.isqrt(2 * _TILES_PER_CORE * get_total_cores(df.sparkSession))
    num_blocks = max(
        math.ceil(row_count / max_block_rows),
        min(balanced_blocks, row_count // _MIN_BLOCK_ROWS),
        1,
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, diagonal, right = (
            tile.filter(pc.equal(tile["side"], side)) for side in (-1, 0, 1)
        )
        if len(diagonal):
            return compare(diagonal, diagonal)
        return compare(left, right) if len(left) and len(right) else empty_table

    replicated_df = df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_blocks}) AS block",
        f"explode(sequence(0, {num_blocks - 1})) AS met",
    )
    max_block_sql = "greatest(block, met)"
    tiled_df = replicated_df.selectExpr(
        *df.columns,
        "int(sign(block - met)) AS side",
        f"{max_block_sql} * ({max_block_sql} + 1) DIV 2 + least(block, met) AS tile",
    )
    return group_by_tile(tiled_df, math.comb(num_blocks + 1, 2)).applyInArrow(
        compare_tile, schema
    )


def group_by_tile(
    df: DataFrame, num_tiles: int, num_tasks: int | None = None
) -> GroupedData:
    """Group rows by ``tile``, an index from 0 to ``num_tiles - 1``.

    Tiles are small but expensive to process, so they are repartitioned evenly in a way that
    prevents coalescing. ``num_tasks`` defaults to the session's shuffle partition count.
    """
    num_tasks = max(
        min(num_tiles, num_tasks or get_shuffle_partitions(df.sparkSession)), 1
    )
    # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
    with_task_df = df.toDF(*df.columns).withColumn(
        "task", F.expr(f"int(tile % {num_tasks})")
    )
    return with_task_df.repartitionById(num_tasks, "task").groupBy("task", "tile")


def _plan_tile_layout(
    sizes: Sequence[Row], num_tasks: int, max_probes: int, max_targets: int
) -> tuple[list[tuple], int]:
    """Return ``_TILE_LAYOUT_SCHEMA`` rows and the tile count for (cell, probes, targets) counts."""
    total_pairs = sum(num_probes * num_targets for _, num_probes, num_targets in sizes)
    layout, num_tiles = [], 0
    for cell, num_probes, num_targets in sizes:
        if num_probes and num_targets:
            width = math.ceil(num_targets / max_targets)
            proportional_tiles = num_tasks * num_probes * num_targets / total_pairs
            balanced_height = min(
                round(proportional_tiles / width), num_probes // _MIN_BLOCK_ROWS
            )
            height = max(balanced_height, math.ceil(num_probes / max_probes))
            layout.append((cell, num_tiles, height, width))
            num_tiles += height * width
    return layout, num_tiles
