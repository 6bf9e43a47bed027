"""Preprocessing of a labelled feature table for data mining."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features import profiling
from tillstar.operators.features.encoding import one_hot
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import MinMaxScaling, feature_ranges
from tillstar.operators.features.splitting import (
    DEFAULT_TEST_SIZE,
    Split,
    train_test_split,
)
from tillstar.operators.relational.quantiles import QUARTILES
from tillstar.sources.exports import write_csv, write_parquet, write_run_metadata

RANGE_DECIMALS = 3
_RUN_METADATA_SCHEMA = {
    "n_rows": "bigint",
    "dropped_rows": "bigint",
    "feature_columns": "array<string>",
    "class_labels": "array<string>",
    "train_size": "bigint",
    "test_size": "bigint",
    "outlier_counts": "array<bigint>",
}


def prepare_features(
    samples: Samples,
    output_dir: str,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    data_source: str | None = None,
) -> DataFrame:
    """Drop incomplete samples, then scale, encode, profile and split the rest.

    Writes profiles as CSV and per-sample tables as Parquet under ``output_dir``. Returns one row of
    run metadata, which is also written as JSON with the ``data_source``. Its ``outlier_counts``
    follow the order of ``feature_columns``.
    """
    spark = samples.spark
    complete_samples = samples.complete()
    profile, missing_counts = run_concurrently(
        spark,
        lambda: materialize(profiling.feature_profile(complete_samples)),
        lambda: materialize(profiling.missing_counts(samples.rows)),
    )
    feature_stats = profile.collect()
    total_count = missing_counts.first().total_rows
    scaling = MinMaxScaling({row.feature: (row.min, row.max) for row in feature_stats})
    (split, classes), *_ = run_concurrently(
        spark,
        lambda: _split_and_encode(
            scaling.apply(complete_samples), output_dir, test_size, seed
        ),
        lambda: _write_profiles(profile, output_dir),
        lambda: write_parquet(scaling.to_table(spark), f"{output_dir}/scaling"),
        lambda: write_csv(missing_counts, f"{output_dir}/missing_values"),
    )
    outlier_counts = {row.feature: row.outliers or 0 for row in feature_stats}
    complete_count = split.train_rows + split.test_rows
    metadata = (
        complete_count,
        total_count - complete_count,
        list(samples.features),
        [str(label) for label in classes],
        split.train_rows,
        split.test_rows,
        [outlier_counts[feature] for feature in samples.features],
    )
    metadata_df = create_local_df(spark, [metadata], _RUN_METADATA_SCHEMA)
    write_run_metadata(metadata_df, output_dir, data_source)
    return metadata_df


def scale_and_save_params(samples: Samples, output_dir: str) -> Samples:
    """Min-max scale the samples and write the ``scaling`` parameters and ``scaled_ranges``."""
    scaling = MinMaxScaling.fit(samples)
    scaled = scaling.apply(samples)
    run_concurrently(
        samples.spark,
        lambda: write_parquet(scaling.to_table(samples.spark), f"{output_dir}/scaling"),
        lambda: write_csv(
            feature_ranges(scaled, RANGE_DECIMALS), f"{output_dir}/scaled_ranges"
        ),
    )
    return scaled


def _write_profiles(profile: DataFrame, output_dir: str) -> None:
    """Write the profile reports. Scaling is linear, so scaled stats derive from unscaled ones."""
    location_stats = ("mean", "min", "max", *QUARTILES, "whisker_low", "whisker_high")
    offsets = {"std": "std", **{name: f"{name} - min" for name in location_stats}}
    span = F.expr("IF(max > min, max - min, 1)")
    scaled = profile.withColumns(
        {name: F.expr(offset) / span for name, offset in offsets.items()}
    )
    range_cols = [F.round(name, RANGE_DECIMALS).alias(name) for name in ("min", "max")]
    reports = {
        "unscaled_summary": profile.select(*profiling.SUMMARY_COLUMNS),
        "summary": scaled.select(*profiling.SUMMARY_COLUMNS),
        "box_statistics": scaled.where("n > 0").select(*profiling.BOX_COLUMNS),
        "scaled_ranges": scaled.select("feature", *range_cols),
    }
    writes = [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in reports.items()
    ]
    run_concurrently(profile.sparkSession, *writes)


def _split_and_encode(
    scaled: Samples, output_dir: str, test_size: float, seed: int
) -> tuple[Split, list[Any]]:
    """Write the outputs that need row-level data; return the train/test split and class labels."""
    split = train_test_split(scaled, test_size, seed).materialized()
    samples = split.samples
    classes = split.samples.classes()
    run_concurrently(
        scaled.spark,
        lambda: write_parquet(
            split.train.rows.drop("position", "split"), f"{output_dir}/train"
        ),
        lambda: write_parquet(
            split.test.rows.drop("position", "split"), f"{output_dir}/test"
        ),
        lambda: write_csv(split.class_counts(), f"{output_dir}/split_classes"),
        lambda: write_parquet(one_hot(samples, classes), f"{output_dir}/one_hot"),
        lambda: write_csv(
            profiling.correlation_matrix(samples), f"{output_dir}/correlations"
        ),
        lambda: write_csv(
            profiling.class_histograms(samples), f"{output_dir}/histograms"
        ),
        lambda: write_csv(
            profiling.pair_density(samples), f"{output_dir}/pair_density"
        ),
    )
    return split, classes
