"""Classification metrics. Rows with a missing true or predicted label are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import column


def confusion_matrix(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Return (truth, predicted, samples) for every observed label combination."""
    labels_df = df.select(
        column(label_col).alias("truth"), column(pred_col).alias("predicted")
    )
    return (
        labels_df.dropna()
        .groupBy("truth", "predicted")
        .agg(F.count("*").alias("samples"))
    )


def class_scores(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Return row counts, precision, recall and F1 per true or predicted class; 0 if undefined."""
    exploded_df = confusion_matrix(df, label_col, pred_col).selectExpr(
        "samples",
        "truth = predicted AS agrees",
        "posexplode(array(truth, predicted)) AS (side, label)",
    )
    counts_df = exploded_df.groupBy("label").agg(
        F.expr("sum(IF(side = 0, samples, 0)) AS true_rows"),
        F.expr("sum(IF(side = 1, samples, 0)) AS predicted_rows"),
        F.expr("sum(IF(side = 0 AND agrees, samples, 0)) AS agreeing_rows"),
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(agreeing_rows, predicted_rows), 0) AS precision",
        "coalesce(try_divide(agreeing_rows, true_rows), 0) AS recall",
        "2 * agreeing_rows / (true_rows + predicted_rows) AS f1",
    )


def macro_scores(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Return a single row of (samples, classes, accuracy, precision, recall, f1).

    Precision, recall and F1 are macro-averaged, whereas MLlib weights classes by their support.
    """
    return class_scores(df, label_col, pred_col).selectExpr(
        "coalesce(sum(true_rows), 0) AS samples",
        "count(*) AS classes",
        "sum(agreeing_rows) / sum(true_rows) AS accuracy",
        "avg(precision) AS precision",
        "avg(recall) AS recall",
        "avg(f1) AS f1",
    )
