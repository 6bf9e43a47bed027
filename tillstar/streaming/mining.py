"""Streaming jobs that update association rules and score samples with a saved model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.core.frames import create_local_df, with_columns_evaluated_once
from tillstar.core.session import run_concurrently
from tillstar.functions.columns import column
from tillstar.functions.itemsets import as_itemset
from tillstar.operators.associations.baskets import DEFAULT_MIN_SUPPORT, item_counts
from tillstar.operators.associations.cooccurrence import pair_counts
from tillstar.operators.associations.rules import (
    DEFAULT_MIN_CONFIDENCE,
    rules_from_itemsets,
    unwrap_pair_rules,
)
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import SCALING_TABLE, MinMaxScaling
from tillstar.operators.models.centers import assign_to_centers
from tillstar.operators.models.cluster_scores import class_means
from tillstar.sources.batch_tables import BatchTable, CounterTable
from tillstar.sources.exports import read_parquet, write_parquet
from tillstar.streaming import runner


class PairRuleTracker:
    """Maintains the basket, item and pair counts used to derive pairwise association rules.

    Infrequent pairs are not pruned, since they may become frequent later. Each micro-batch
    writes only its own counts and never rereads earlier baskets. Every basket contains the empty
    itemset, so its count is the total number of baskets.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        schema = {"itemset": "array<string>", "baskets": "bigint"}
        self._counts = CounterTable(spark, f"{location}/counts", schema, ["itemset"])

    def start(
        self, baskets_df: DataFrame, items_col: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume counting a stream of baskets whose items are listed in ``items_col``."""
        items_df = baskets_df.select(column(items_col).alias("items"))
        return runner.start(items_df, self._write_batch, self._location, interval)

    def counts(self) -> DataFrame:
        """Return current (itemset, baskets) counts for the empty itemset and each item and pair."""
        return self._counts.read()

    def rules(
        self,
        min_support: float = DEFAULT_MIN_SUPPORT,
        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    ) -> DataFrame:
        """Return the pairwise association rules for all baskets processed so far."""
        counts_df = self.counts()
        num_baskets = sum(
            row.baskets for row in counts_df.where("size(itemset) = 0").collect()
        )
        frequent_df = counts_df.where(F.col("baskets") / num_baskets >= min_support)
        return unwrap_pair_rules(
            rules_from_itemsets(frequent_df, num_baskets, min_confidence)
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with runner.cached(
            with_columns_evaluated_once(batch_df, {"items": as_itemset("items")})
        ) as baskets_df:
            # Append a null sentinel to every basket; array_compact turns it into the empty itemset.
            item_counts_df = item_counts(
                baskets_df.selectExpr("array_append(items, NULL) AS items")
            )
            itemsets_df = item_counts_df.selectExpr(
                "array_compact(array(item)) AS itemset", "baskets"
            )
            self._counts.write(itemsets_df.union(pair_counts(baskets_df)), batch_id)


class NearestCenterScorer:
    """Assigns streaming samples to the nearest class centroid of a previously saved model."""

    _CENTERS = {"label": "string", "center": "map<string,double>"}

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location
        schema = {"id": "bigint", "nearest_class": "string", "distance": "double"}
        self._assignments = BatchTable(spark, f"{location}/assignments", schema)

    def fit(self, samples: Samples) -> None:
        """Fit and save the min-max scaler and scaled class centroids, using complete samples."""
        scaler = MinMaxScaling.fit(samples.complete())
        labels, means = class_means(scaler.apply(samples.complete()))
        rows = [
            (str(label), dict(zip(samples.features, mean, strict=True)))
            for label, mean in zip(labels, means.tolist(), strict=True)
        ]
        centers_df = create_local_df(self._spark, rows, self._CENTERS)
        run_concurrently(
            self._spark,
            lambda: write_parquet(
                scaler.to_table(self._spark), f"{self._location}/scaling"
            ),
            lambda: write_parquet(centers_df, f"{self._location}/centers"),
        )

    def start(self, samples: Samples, interval: str | None = None) -> StreamingQuery:
        """Start or resume scoring the samples that have finite features, labelled or not."""
        scaling_df = read_parquet(
            self._spark, f"{self._location}/scaling", SCALING_TABLE
        )
        centers_df = read_parquet(
            self._spark, f"{self._location}/centers", self._CENTERS
        )
        centers = dict(centers_df.collect())
        labels = sorted(centers)
        means = np.array(
            [[centers[label][name] for name in samples.features] for label in labels]
        )
        scaled = MinMaxScaling.from_table(scaling_df).apply(samples.measured())
        nearest_df = assign_to_centers(scaled.rows, scaled.features, means)
        assignments_df = nearest_df.where("cluster IS NOT NULL").select(
            column(samples.id).alias("id"),
            F.lit(labels)
            .cast("array<string>")[F.col("cluster")]
            .alias("nearest_class"),
            F.sqrt("squared_distance").alias("distance"),
        )
        return runner.start(
            assignments_df, self._assignments.write, self._location, interval
        )

    def assignments(self) -> DataFrame:
        """Return (id, nearest_class, distance) for the samples scored so far."""
        return self._assignments.read()
