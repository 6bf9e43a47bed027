"""Streaming data quality checks for fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.core.workspace import materialize
from tillstar.operators.warehouse.quality import count_violations
from tillstar.sources.batch_tables import CounterTable
from tillstar.streaming import runner

_CHECKS = {
    "bad_amounts": "amount_consistency",
    "null_keys": "null_fks",
    "bad_flags": "return_flag",
}
_COUNTS = ["rows_checked", *_CHECKS, "unknown_products"]


class FactMonitor:
    """Tracks the number of rows checked and the violations of each check per load date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        schema = {"load_date": "date", **dict.fromkeys(_COUNTS, "bigint")}
        self._faults = CounterTable(spark, f"{location}/faults", schema, ["load_date"])

    def start(
        self, facts_df: DataFrame, products_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume validating a stream of facts against a static product dimension."""
        product_keys_df = materialize(
            products_df.selectExpr("product_key", "true AS listed").distinct()
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._faults.write(
                _count_violations_by_day(batch_df, product_keys_df), batch_id
            )

        return runner.start(facts_df, write_batch, self._location, interval)

    def faults(self) -> DataFrame:
        """Return the current row and violation counts per load date."""
        return self._faults.read()


def _count_violations_by_day(
    facts_df: DataFrame, product_keys_df: DataFrame
) -> DataFrame:
    # Pre-aggregate to one row per product and day so that best sellers do not skew the join.
    counts_df = facts_df.groupBy(
        F.to_date("load_timestamp").alias("load_date"), "product_key"
    ).agg(
        F.count("*").alias("rows_checked"),
        *[count_violations(check).alias(name) for name, check in _CHECKS.items()],
    )
    joined_df = counts_df.join(product_keys_df, "product_key", "left").selectExpr(
        "*", "IF(product_key IS NULL OR listed, 0, rows_checked) AS unknown_products"
    )
    return joined_df.groupBy("load_date").agg(
        *[F.sum(name).alias(name) for name in _COUNTS]
    )
