"""Principal component analysis (PCA) of centred, unstandardised features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.functions.columns import quoted
from tillstar.operators.features.samples import Samples


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length components sorted by descending sample variance; empty if total variance is 0."""

    features: tuple[str, ...]
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def project(self, df: DataFrame, num_components: int = 2) -> DataFrame:
        """Add coordinates ``pc1``, ``pc2``... and their combined ``explained`` variance ratio."""
        coordinates = {f"pc{i + 1}": F.lit(0.0) for i in range(num_components)}
        for name, direction in zip(coordinates, self.directions.tolist(), strict=False):
            terms = zip(
                map(quoted, self.features), self.mean.tolist(), direction, strict=True
            )
            coordinates[name] = F.expr(
                " + ".join(
                    f"({feature} - ({mean!r}D)) * ({weight!r}D)"
                    for feature, mean, weight in terms
                )
            )
        total_variance = self.variances.sum()
        explained_ratio = (
            float(self.variances[:num_components].sum() / total_variance)
            if total_variance
            else None
        )
        return df.withColumns(
            {**coordinates, "explained": F.lit(explained_ratio).cast("double")}
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return (component, variance, explained, cumulative) rows, numbering components from 1."""
        ratios = self.variances / self.variances.sum()
        metrics = np.column_stack([self.variances, ratios, ratios.cumsum()]).tolist()
        return create_local_df(
            spark,
            [(component, *row) for component, row in enumerate(metrics, start=1)],
            {
                "component": "int",
                "variance": "double",
                "explained": "double",
                "cumulative": "double",
            },
        )


def fit_pca(samples: Samples) -> PrincipalComponents:
    """Fit all components, orienting each so that its largest-magnitude loading is positive."""
    width = len(samples.features)
    vectors_df = samples.rows.select(
        array_to_vector(samples.vector()).alias("features")
    )
    moments = Summarizer.metrics("mean", "variance").summary(F.col("features"))
    # A grouped aggregate returns no rows for empty input, whereas a global aggregate would raise.
    summaries = (
        vectors_df.groupBy(F.col("features").isNull())
        .agg(moments.alias("of"))
        .collect()
    )
    total_variance = sum(summary.of.variance.toArray().sum() for summary in summaries)
    if not total_variance:
        return PrincipalComponents(
            samples.features, np.zeros(width), np.empty((0, width)), np.empty(0)
        )
    model = PCA(k=width, inputCol="features").fit(vectors_df)
    directions = model.pc.toArray().T
    largest_loadings = directions[np.arange(width), np.abs(directions).argmax(axis=1)]
    return PrincipalComponents(
        samples.features,
        summaries[0].of.mean.toArray(),
        directions * np.sign(largest_loadings)[:, None],
        model.explainedVariance.toArray() * total_variance,
    )
