"""Random-looking values computed from a row's identity.

Unlike ``rand()``, they do not change with the partitioning or when a lost task is run again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column

DEFAULT_SEED = 42
_UNIFORM_BITS = 52


def shuffle_key(row_id: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """The MD5 digest of ``<seed>:<id>``: a shuffled order that any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), column(row_id).cast("string")))


def uniform(purpose: str, *identity: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """A value spread evenly between 0 and 1; draws for different purposes are independent."""
    hashed = F.xxhash64(F.lit(f"{seed}:{purpose}"), *map(column, identity))
    return (F.shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5) / float(
        2**_UNIFORM_BITS
    )


def standard_normal(
    purpose: str, *identity: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """A normal value with mean 0 and deviation 1, by the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(f"{purpose} radius", *identity, seed=seed)) * -2)
    return radius * F.cos(uniform(f"{purpose} angle", *identity, seed=seed) * math.tau)
