"""Mine association rules from baskets and report the top rules by lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.operators.associations.baskets import DEFAULT_MIN_SUPPORT, Baskets
from tillstar.operators.associations.rules import (
    DEFAULT_MIN_CONFIDENCE,
    TOP_RULES,
    association_rules,
    top_rules,
)
from tillstar.sources.exports import write_csv, write_json, write_parquet

_RUN_RECORD_SCHEMA = {
    "n_transactions": "bigint",
    "min_support": "double",
    "min_confidence": "double",
    "rules_found": "bigint",
    "rules_kept": "bigint",
}


def mine_basket_rules(
    baskets: Baskets,
    folder: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    top_n: int = TOP_RULES,
) -> DataFrame:
    """Write all ``rules``, the ``top_rules`` by lift and ``run`` metadata, even with no rules.

    Returns the top rules, with the total basket and rule counts added to each row.
    """
    spark = baskets.rows.sparkSession
    rules = write_parquet(
        association_rules(baskets, min_support, min_confidence), f"{folder}/rules"
    )
    best_rules = top_rules(rules.drop("baskets"), top_n)
    rule_count, _ = run_concurrently(
        spark, rules.count, lambda: write_csv(best_rules, f"{folder}/top_rules")
    )
    run_record = (
        baskets.total,
        min_support,
        min_confidence,
        rule_count,
        min(rule_count, top_n),
    )
    write_json(
        create_local_df(spark, [run_record], _RUN_RECORD_SCHEMA), f"{folder}/run"
    )
    totals = {"n_transactions": baskets.total, "rules_found": rule_count}
    return best_rules.withColumns(
        {name: F.lit(value).cast("bigint") for name, value in totals.items()}
    )
