"""Exact-size train/test splits that do not depend on input partitioning or row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.core.session import get_shuffle_partitions
from tillstar.core.workspace import materialize
from tillstar.functions.columns import column
from tillstar.functions.randomness import DEFAULT_SEED, shuffle_key
from tillstar.operators.features.samples import Samples
from tillstar.operators.relational.numbering import number_by_id, slice_offset

DEFAULT_TEST_SIZE = 0.2
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class Split:
    """Samples with a 1-based ``position`` and a ``split`` column set to "train" or "test"."""

    samples: Samples
    train_rows: int
    test_rows: int

    @property
    def train(self) -> Samples:
        """The training samples."""
        return self.samples.where("split = 'train'")

    @property
    def test(self) -> Samples:
        """The held-out samples."""
        return self.samples.where("split = 'test'")

    def materialized(self) -> Split:
        """Materialize the split to avoid recomputing it on repeated reads."""
        materialized_samples = self.samples.with_rows(materialize(self.samples.rows))
        return Split(materialized_samples, self.train_rows, self.test_rows)

    def class_counts(self) -> DataFrame:
        """Return (label, train_rows, test_rows, total_rows) for each class."""
        return self.samples.rows.groupBy(column(self.samples.label)).agg(
            F.expr("count_if(split = 'train') AS train_rows"),
            F.expr("count_if(split = 'test') AS test_rows"),
            F.count("*").alias("total_rows"),
        )


def train_test_split(
    samples: Samples,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    shuffle: bool = True,
) -> Split:
    """Order by seeded hash, or by id if not shuffled, and hold out the last ``test_size`` fraction.

    The split is not stratified by class.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size has to lie strictly between 0 and 1, not {test_size}"
        )
    if shuffle:
        ranked_df, total = _shuffled_positions(samples, seed)
    else:
        ranked_df = number_by_id(samples.rows, samples.id, "position")
        total = samples.rows.count()
    train_rows = int(total * (1 - test_size))
    split_df = ranked_df.selectExpr(
        "*", f"IF(position <= {train_rows}, 'train', 'test') AS split"
    )
    return Split(samples.with_rows(split_df), train_rows, total - train_rows)


def _shuffled_positions(samples: Samples, seed: int) -> tuple[DataFrame, int]:
    """Number rows in hash order. Hashes are uniform, so their leading bits give even slices."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(samples.spark)
    keyed_df = samples.rows.withColumn(
        "_key", shuffle_key(samples.id, seed)
    ).selectExpr(
        "*",
        f"int(shiftright(bigint(conv(left(_key, 8), 16, 10)) * {num_slices}, 32)) AS _slice",
    )
    slice_sizes = keyed_df.groupBy("_slice").count().collect()
    row_num = F.row_number().over(
        Window.partitionBy("_slice").orderBy("_key", column(samples.id))
    )
    position = row_num.cast("bigint") + slice_offset(F.col("_slice"), slice_sizes)
    ranked_df = keyed_df.withColumn("position", position).drop("_key", "_slice")
    return ranked_df, sum(size for _, size in slice_sizes)
