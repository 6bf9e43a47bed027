"""Queries for decision trees, k-nearest neighbors (k-NN) and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.workspace import new_scratch_path
from tillstar.operators.features.encoding import decode_labels
from tillstar.operators.features.splitting import train_test_split
from tillstar.operators.models import classification_scores
from tillstar.operators.models.neighbors import (
    approximate_neighbors,
    exact_neighbors,
    predict_by_majority_vote,
)
from tillstar.operators.models.tree import fit_tree
from tillstar.plans import classification
from tillstar.plans.model_selection import select_classifier
from tillstar.queries import inputs
from tillstar.sources.datasets import dataset_path, read_dataset_table


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a decision tree and a k-NN classifier (k=5) on the same test set."""
    samples = inputs.load_flowers(spark, data_dir)
    return classification.compare_classifiers(
        samples, new_scratch_path(spark, "classifiers")
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree predictions for the test set and export the evaluation metrics."""
    return classification.evaluate_tree(
        inputs.load_flowers(spark, data_dir), new_scratch_path(spark, "tree")
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the training set and return its nodes."""
    split = classification.scale_and_split(inputs.load_flowers(spark, data_dir))
    return fit_tree(split.train).to_table(spark)


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then return its votes for each test sample."""
    samples = inputs.load_flowers(spark, data_dir)
    output_dir = new_scratch_path(spark, "forest")
    return classification.evaluate_forest(samples, output_dir).drop("confidence")


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold accuracy of three trees and three k-NN models, and save the best model."""
    samples = inputs.load_flowers(spark, data_dir)
    source_path = dataset_path(data_dir, "flower_samples")
    return select_classifier(
        samples, new_scratch_path(spark, "model-selection"), data_source=source_path
    )


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test sample with exact k-NN (k=5) and list its neighbors."""
    split = classification.scale_and_split(inputs.load_flowers(spark, data_dir))
    return predict_by_majority_vote(
        exact_neighbors(split.train.points(), split.test.points())
    ).selectExpr(
        "id AS sample_id", "label AS class_name", "neighbor_ids", "predicted", "votes"
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test embedding with approximate k-NN (k=5) and list its neighbors."""
    split = train_test_split(
        inputs.embeddings(spark, data_dir).labelled()
    ).materialized()
    return predict_by_majority_vote(
        approximate_neighbors(split.train.points(), split.test.points())
    ).selectExpr("id AS vec_id", "label", "neighbor_ids", "mean_distance", "predicted")


def score_unlabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a decision tree, then classify the unlabelled samples."""
    samples = inputs.load_flowers(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    classification.train_and_store_tree(samples, f"{output_dir}/model")
    return classification.predict_with_stored_model(
        samples.unlabelled(), f"{output_dir}/model", f"{output_dir}/predictions"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged metrics, using reviewed labels as ground truth."""
    return classification_scores.macro_scores(
        _join_true_labels(spark, data_dir), "truth", "class_name"
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class precision, recall and F1 that ``classification_metrics`` averages."""
    return classification_scores.class_scores(
        _join_true_labels(spark, data_dir), "truth", "class_name"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of original labels against reviewed labels."""
    return classification_scores.confusion_matrix(
        _join_true_labels(spark, data_dir), "truth", "class_name"
    )


def _join_true_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    class_names = read_dataset_table(spark, data_dir, "flower_classes").toDF(
        "class_code", "truth"
    )
    true_labels = decode_labels(
        read_dataset_table(spark, data_dir, "flower_reviews"), class_names, "class_code"
    )
    return inputs.load_flowers(spark, data_dir).rows.join(true_labels, "sample_id")
