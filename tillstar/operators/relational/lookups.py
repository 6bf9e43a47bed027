"""Skew-tolerant joins from facts to dimensions.

A dimension is broadcast if its measured size is within the broadcast threshold. Otherwise both
sides are shuffled, and hot keys are salted with a hash of the first fact column, which should
therefore be the row id. Each dimension is read twice, so it should be stored or materialized.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstar.core.session import run_concurrently, get_shuffle_partitions
from tillstar.core.workspace import materialize
from tillstar.functions.columns import column, quoted
from tillstar.functions.randomness import DEFAULT_SEED

# Spark's default is lower because it relies on size estimates, whereas these sizes are measured.
_DEFAULT_BROADCAST_LIMIT = "64MB"
_BYTES_PER_FIELD = 16
# Fraction of fact rows sampled to detect hot keys in a shuffle join. Sampling only affects
# partitioning, never the join result.
_HOT_KEY_SAMPLE = 0.01
_ROWS_PER_SALT = 10_000
_SHARES_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A dimension to look up, with its join keys and join options.

    ``how`` is "inner" or "left"; with "left", unmatched facts get the ``defaults`` for the
    dimension's columns, or nulls. With ``null_safe`` a null key matches a null key.
    """

    dimension: DataFrame
    on: Sequence[str]
    how: str = "inner"
    null_safe: bool = False
    defaults: Mapping[str, Any] = field(default_factory=dict)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join the facts to one dimension, adding its non-key columns."""
    return lookup_all(facts, Lookup(dimension, on, how, null_safe))


def lookup_all(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join the facts to several dimensions, adding their non-key columns.

    Each join is planned against the input facts, so hot key detection never reruns earlier joins.
    """
    join_fns = run_concurrently(
        facts.sparkSession, *[partial(_plan_join, facts, spec) for spec in lookups]
    )
    for join_fn in join_fns:
        facts = join_fn(facts)
    defaults = {
        name: value for spec in lookups for name, value in spec.defaults.items()
    }
    return facts.fillna(defaults) if defaults else facts


def star_join(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Inner-join a fact table to dimensions, using each dimension's first column as the key."""
    return lookup_all(fact, *[Lookup(dim, dim.columns[:1]) for dim in dimensions])


def deduplicate_by_highest_key(
    dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Return the highest surrogate key per non-null natural key, so lookups never fan out."""
    non_null_df = dimension.where(F.col(natural_key).isNotNull())
    return materialize(non_null_df.groupBy(natural_key).agg(F.max(key).alias(key)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Intended for joins without skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a frame against ``spark.sql.autoBroadcastJoinThreshold``, or 64 MB if it is unset."""
    conf = df.sparkSession.conf
    threshold = _parse_bytes(
        conf.get("spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT)
    )
    if threshold <= 0:
        return False
    width_exprs = [
        f"coalesce(octet_length(CAST({quoted(schema_field.name)} AS string)), 0L)"
        for schema_field in df.schema
        if not isinstance(schema_field.dataType, NumericType)
    ]
    row_bytes = " + ".join([str(_BYTES_PER_FIELD * len(df.schema)), *width_exprs])
    [(total_bytes,)] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return total_bytes <= threshold


def _plan_join(facts: DataFrame, wanted: Lookup) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast or salted join function, which also accepts facts with added columns."""
    if fits_broadcast(wanted.dimension):
        broadcast_lookup = replace(wanted, dimension=F.broadcast(wanted.dimension))
        return lambda df: _join(df, broadcast_lookup)
    hot_keys = Lookup(
        F.broadcast(_find_hot_keys(facts, wanted.on)), wanted.on, "left", null_safe=True
    )
    return lambda df: _salted_join(df, wanted, hot_keys)


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling and return each with the number of salts it needs.

    At most ``num_buckets`` keys can each exceed ``1 / num_buckets`` of the rows, so the
    remaining keys need no salting.
    """
    num_buckets = _SHARES_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    sampled = facts.select(*map(column, on)).sample(_HOT_KEY_SAMPLE, DEFAULT_SEED)
    counts = sampled.groupBy(*map(column, on)).agg(F.count("*").alias("_sampled"))
    required_salts = F.ceil(F.col("_sampled") / (_HOT_KEY_SAMPLE * _ROWS_PER_SALT))
    hot_keys = (
        counts.where(required_salts > 1).orderBy(F.desc("_sampled")).limit(num_buckets)
    )
    num_salts = F.least(required_salts, F.lit(num_buckets)).cast("int")
    return materialize(hot_keys.withColumn("_salts", num_salts).drop("_sampled"))


def _salted_join(facts: DataFrame, wanted: Lookup, hot_keys: Lookup) -> DataFrame:
    num_salts = F.coalesce(F.col("_salts"), F.lit(1))
    fact_salt = F.pmod(F.hash(column(facts.columns[0])), num_salts)
    dim_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_facts = _join(facts, hot_keys).withColumn("_salts", fact_salt)
    salted_dim = _join(wanted.dimension, hot_keys).withColumn("_salts", dim_salts)
    joined = _join(
        salted_facts, replace(wanted, dimension=salted_dim, on=[*wanted.on, "_salts"])
    )
    return joined.drop("_salts")


def _join(facts: DataFrame, wanted: Lookup) -> DataFrame:
    """Equi-join to the dimension, preserving the facts' key columns and column order."""
    renames = {name: f"_right_{i}" for i, name in enumerate(wanted.on)}
    eq_op = "<=>" if wanted.null_safe else "="
    condition = " AND ".join(
        f"{quoted(name)} {eq_op} {alias}" for name, alias in renames.items()
    )
    dimension = wanted.dimension.withColumnsRenamed(renames)
    return facts.join(dimension, F.expr(condition), wanted.how).drop(*renames.values())


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
