"""Label and probability helpers shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and invalid or conflicting labels."""
    valid_labels = conform_to_schema(
        labels, {"doc_id": "bigint", "label": "int"}
    ).where("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_ranges.where("doc_id IS NOT NULL AND label = most").drop("most")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
