"""Queries for preprocessing and profiling the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.core.workspace import materialize, new_scratch_path
from tillstar.operators.features import encoding, profiling, scaling, splitting
from tillstar.operators.features.look_alikes import generate_synthetic_samples
from tillstar.plans.preprocessing import (
    RANGE_DECIMALS,
    prepare_features,
    scale_and_save_params,
)
from tillstar.queries import inputs
from tillstar.sources.datasets import dataset_path, read_dataset_table
from tillstar.sources.exports import write_csv, write_parquet


def feature_preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, scale, encode, profile and split the samples, and return the run report."""
    samples = inputs.load_flowers(spark, data_dir)
    source_path = dataset_path(data_dir, "flower_samples")
    return prepare_features(
        samples, new_scratch_path(spark, "features"), data_source=source_path
    )


def attach_decoded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample's features with the code and name of its reviewed label."""
    class_names = read_dataset_table(spark, data_dir, "flower_classes").toDF(
        "class_code", "reviewed_class"
    )
    labels = encoding.decode_labels(
        read_dataset_table(spark, data_dir, "flower_reviews"), class_names, "class_code"
    )
    features = inputs.load_flowers(spark, data_dir).rows.drop("class_name")
    return encoding.attach_labels(features, labels, "sample_id")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of all samples to [0, 1] and save the fitted parameters."""
    return scale_and_save_params(
        inputs.load_flowers(spark, data_dir), new_scratch_path(spark, "scaling")
    ).rows


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite min and max of each unscaled feature, rounded to three decimals."""
    return scaling.feature_ranges(inputs.load_flowers(spark, data_dir), RANGE_DECIMALS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in each class."""
    return profiling.class_distribution(inputs.load_flowers(spark, data_dir))


def one_hot_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the classes, saving the wide format and returning the long format."""
    samples = inputs.load_flowers(spark, data_dir)
    categories = samples.classes()
    write_parquet(
        encoding.one_hot(samples, categories), new_scratch_path(spark, "one-hot")
    )
    return encoding.one_hot_long(samples, categories)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, mean, stddev, min, max and quartiles, and export as CSV."""
    summary = materialize(
        profiling.summary_statistics(inputs.load_flowers(spark, data_dir))
    )
    write_csv(summary, new_scratch_path(spark, "summary"))
    return summary


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of features."""
    return profiling.correlation_matrix(inputs.load_flowers(spark, data_dir))


def box_stats_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for each scaled feature."""
    return profiling.feature_box_statistics(inputs.load_scaled_flowers(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms for each scaled feature."""
    return profiling.class_histograms(inputs.load_scaled_flowers(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 2D histograms for every pair of scaled features."""
    return profiling.pair_density(inputs.load_scaled_flowers(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete sample's deterministic shuffle position and 80/20 split assignment."""
    split = splitting.train_test_split(inputs.load_flowers(spark, data_dir).complete())
    return split.samples.rows.select("sample_id", "position", "split")


def split_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test samples per class for shuffled and unshuffled splits."""
    samples = inputs.load_flowers(spark, data_dir).complete()
    return union_all(
        splitting.train_test_split(samples, shuffle=ordering == "shuffled")
        .class_counts()
        .select(F.lit(ordering).alias("ordering"), "*")
        for ordering in ("shuffled", "source")
    )


def synthetic_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic sample per complete sample from its class's means and stddevs."""
    return generate_synthetic_samples(inputs.load_flowers(spark, data_dir)).rows
